"""Nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a sample (iterative quantisation) turn each vector into
bits. A code is split into substrings, each with an index of its own. Two codes
within a Hamming radius r agree in at least one of m substrings up to r // m
bits, so probing every index for such substrings finds every code within the
radius. Those are ranked by their exact distance.

The radius covers nearly all true neighbours inside the sample, whose
neighbours are farther away than those in the full table. A query that finds
fewer rows than asked for in a block of the index widens its radius there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import share_code
from .vectors import common_length, sample_vectors, usable_vectors

SUBSTRING_BITS = 16
_SAMPLE, _SAMPLE_QUERIES = 4096, 256
_BLOCK, _QUERY_BLOCK = 4096, 256


class HashCodes:
    """Binary codes from ``rotations`` learned rotations, and the radius to search."""

    def __init__(self, sample: np.ndarray, k: int, least_bits: int = 256, rounds: int = 20,
                 covered: float = 0.99, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        self.scale = max(float(np.abs(sample - self.mean).max()), 1e-300)
        x = (sample - self.mean) / self.scale
        self.rotations = []
        for _ in range(-(-least_bits // x.shape[1])):
            r = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
            for _ in range(rounds):  # the rotation that brings x closest to its own signs
                u, _, v = np.linalg.svd(np.where(x @ r >= 0, 1.0, -1.0).T @ x)
                r = (u @ v).T
            self.rotations.append(r)
        codes, queries = self.codes(sample), sample[:_SAMPLE_QUERIES]
        self.substrings = codes.shape[1]
        away = np.stack([np.square((sample - q) / self.scale).sum(axis=1) for q in queries])
        away[np.arange(len(queries)), np.arange(len(queries))] = np.inf
        k = min(k, len(sample) - 1)
        near = np.argpartition(away, k - 1, axis=1)[:, :k] if k else np.empty((len(queries), 0), int)
        bits = np.bitwise_count(codes[:len(queries), None] ^ codes[near]).sum(axis=2)
        self.radius = int(np.quantile(bits, covered)) if bits.size else 0

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Substrings of ``SUBSTRING_BITS`` bits, one column each."""
        y = (x - self.mean) / self.scale
        bits = np.concatenate([y @ r >= 0 for r in self.rotations], axis=1)
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return np.packbits(bits, axis=1).view(np.uint16)


class SubstringIndex:
    """For every substring position, the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.tables.append((values, np.append(starts, len(order)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        probe = radius // len(code)
        seen = np.zeros(len(self.codes), bool)
        for part, (values, starts, order) in zip(code, self.tables, strict=True):
            hit = np.bitwise_count(values ^ part) <= probe
            seen[order[np.repeat(hit, np.diff(starts))]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_neighbours(table: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, id and ``score`` of each query's ``k`` nearest rows found.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. A row with the query's own id is no candidate. Vectors that are
    NULL, all zero, of another length than most or hold a NULL or non-finite
    component take no part, as queries or candidates. Equal rows of ``queries``
    count once. The queries, in blocks, meet all blocks of the index; each
    meeting returns at most ``k`` rows for each query.
    """
    share_code(table.sparkSession)
    length = common_length(table, vector_col)
    rows, asked = (usable_vectors(t, id_col, vector_col, length).where("key is not null and id is not null")
                   for t in (table, queries))
    rows, asked = rows.checkpoint(), asked.distinct()
    id_type = rows.schema["id"].dataType
    out = T.StructType([T.StructField("query_id", id_type), T.StructField("query_key", T.BinaryType()),
                        T.StructField("id", id_type), T.StructField("score", T.DoubleType())])
    sample = sample_vectors(rows, _SAMPLE)
    if not len(sample):
        return table.sparkSession.createDataFrame([], out).select(
            "query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score")
    hashing = table.sparkSession.sparkContext.broadcast(HashCodes(sample, k))
    blocks = -(-rows.count() // _BLOCK)

    entry = F.struct("id", "vector")
    index = (rows.groupBy(F.pmod(F.xxhash64("id", "key"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(entry).alias("rows")))
    groups = (asked.groupBy(F.pmod(F.xxhash64("key", "id"), F.lit(max(1, blocks * _BLOCK // (_QUERY_BLOCK * 50)))).alias("g"))
              .agg(F.collect_list(F.struct("id", "key", "vector")).alias("queries")))
    meetings = (groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                .join(index, "block").select("rows", "queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = hashing.value
        for batch in batches:
            types = [batch.schema.field(0).type.value_type.field("id").type, pa.binary(),
                     batch.schema.field(0).type.value_type.field("id").type, pa.float64()]
            for members, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.array([m["id"] for m in members])
                x = np.array([np.frombuffer(m["vector"], "<f8") for m in members])
                q = np.array([np.frombuffer(w["vector"], "<f8") for w in wanted])
                tables = SubstringIndex(codes.codes(x))
                found: list[tuple] = []
                for w, vector, code in zip(wanted, q, codes.codes(q), strict=True):
                    radius, others = codes.radius, int((ids != w["id"]).sum())
                    while True:
                        at = tables.within(code, radius)
                        at = at[ids[at] != w["id"]]
                        if len(at) >= min(k, others):
                            break
                        radius += len(code)
                    away = _distance(x[at], vector)
                    for n in np.lexsort((ids[at], away))[:k]:
                        found.append((w["id"], w["key"], ids[at[n]], away[n]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[n] for f in found], t) for n, t in enumerate(types)], out.names)

    order = Window.partitionBy("query_id", "query_key").orderBy("score", "id")
    return (meetings.mapInArrow(search, out).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _distance(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(x - q).sum(axis=1))
