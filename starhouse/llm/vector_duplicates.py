"""Near-duplicate vectors, compared within overlapping shards.

1. Centres fitted on a bounded sample divide the vectors into shards. Every
   vector goes to its nearest shards, to as many as it takes for sampled vectors
   to meet a partner at the least cosine in one of them.
2. Each shard compares all its vectors by matrix products. One larger than
   ``BLOCK`` is dealt in blocks, and each two blocks are compared.

Equal vectors count as one, with a weight. A task returns sums and enough links
to connect what is connected, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components
from .near_duplicates import connecting_links
from .shipping import share_code
from .vectors import KEY_BYTES, sample_vectors, unit, usable_vectors

LEAST_OVERLAP, BLOCK = 3, 1024
_VECTORS_PER_CENTRE, _MOST_CENTRES, _SAMPLE, _TRIALS = 300, 2048, 16_384, 4096


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from the first rows of the sample, whose order is random."""
    centres = sample[:count]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def fit_overlap(sample: np.ndarray, centres: np.ndarray, cosine: float) -> int:
    """How many nearest shards a vector needs to meet its partners.

    Each tried vector of the sample gets a made partner at exactly this cosine, in
    a random direction. The least overlap is taken with which all of them meet.
    """
    x = sample[-_TRIALS:]
    away = np.random.default_rng(0).standard_normal(x.shape)
    away -= np.einsum("ij,ij->i", away, x)[:, None] * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = cosine * x + np.sqrt(max(0.0, 1 - cosine ** 2)) * away
    place, other = (np.argsort(np.argsort(-(v @ centres.T), axis=1, kind="stable"), axis=1) for v in (x, partners))
    return min(len(centres), max(LEAST_OVERLAP, int(np.maximum(place, other).min(axis=1).max()) + 1))


def vector_duplicates(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      cosine: float = 0.95) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows found with at least this cosine,
    ``component_id`` is the smallest id reachable through links, ``kept`` marks the
    rows that have it. A vector that is NULL, all zero, of another length than
    most or has a NULL or non-finite component is linked with nothing. Ids may be
    NULL or repeat; rows are told apart by their vectors.
    """
    share_code(table.sparkSession)
    rows = usable_vectors(table, id_col, vector_col).checkpoint()
    nodes = rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("weight"), F.min("id").alias("id"), F.first("vector").alias("vector"))
    found = _compared(nodes, rows, cosine).checkpoint()
    parts = connected_components(found.select(F.col("key").alias("a"), F.col("link").alias("b")))
    links = found.groupBy("key").agg(F.sum("n").alias("n"))
    named = (nodes.select("key", "weight", "id").join(parts.withColumnRenamed("node", "key"), "key", "left")
             .join(links, "key", "left").withColumn("part", F.coalesce("component", "key")))
    lowest = named.groupBy("part").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "part").select(
        "key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.drop("vector").join(named, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def _compared(nodes: DataFrame, rows: DataFrame, cosine: float) -> DataFrame:
    """``(key, n, link)``: linked weight found for a vector in one task, and one link onwards."""
    count = nodes.count()
    sample = sample_vectors(rows, _SAMPLE)
    centres, overlap = np.empty((0, 0)), 0
    if count:
        sample = unit(sample)
        centres = fit_centres(sample, min(len(sample), _MOST_CENTRES, -(-count // _VECTORS_PER_CENTRE)))
        overlap = fit_overlap(sample, centres, cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys, weights, vectors = (c.to_pylist() for c in batch.columns)
            x = unit(np.array([np.frombuffer(v, "<f8") for v in vectors]))
            near = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :overlap].astype("<i4")
            members = [k + np.int64(w).tobytes() + s.tobytes() + v
                       for k, w, s, v in zip(keys, weights, near, vectors, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.ravel()), pa.array(np.repeat(np.array(keys, object), overlap), pa.binary()),
                 pa.array([m for m in members for _ in range(overlap)], pa.binary())],
                ["shard", "key", "member"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, members, others in zip(*batch.columns, strict=True):
                found = _links_of(shard.as_py(), members.as_py(), others.as_py(), cosine, overlap)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in found], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.binary()))],
                    ["key", "n", "link"])

    members = nodes.select("key", "weight", "vector").mapInArrow(place, "shard int, key binary, member binary").checkpoint()
    sizes = members.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = (members.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
              .groupBy("shard", "block", "blocks").agg(F.collect_list("member").alias("members")))
    others = blocks.where("blocks > 1").select("shard", F.col("block").alias("other"), F.col("members").alias("others"))
    two = blocks.where("blocks > 1").join(others, "shard").where("block < other").select("shard", "members", "others")
    one = blocks.select("shard", "members", F.lit(None).cast("array<binary>").alias("others"))
    return one.unionByName(two).mapInArrow(compare, "key binary, n bigint, link binary")


def _unpacked(members: list[bytes], overlap: int):
    """Keys, weights, shards and unit vectors of packed members."""
    head = KEY_BYTES + 8 + 4 * overlap
    keys = [m[:KEY_BYTES] for m in members]
    weights = np.array([int.from_bytes(m[KEY_BYTES:KEY_BYTES + 8], "little") for m in members])
    shards = np.array([np.frombuffer(m, "<i4", overlap, KEY_BYTES + 8) for m in members])
    return keys, weights, shards, unit(np.array([np.frombuffer(m, "<f8", offset=head) for m in members]))


def _links_of(shard: int, members: list[bytes], others: list[bytes] | None, cosine: float, overlap: int) -> list[tuple]:
    """Links among the members or, if ``others`` are given, between the two blocks."""
    keys, weights, shards, x = _unpacked(members, overlap)
    o_keys, o_weights, o_shards, o = (keys, weights, shards, x) if others is None else _unpacked(others, overlap)
    linked = x @ o.T >= cosine
    # Count a pair only in the first shard that both vectors are in.
    earlier = np.unique(shards[shards < shard])
    if len(earlier):
        in_earlier, o_in_earlier = ((s[:, :, None] == earlier).any(axis=1).astype(np.float32) for s in (shards, o_shards))
        linked &= in_earlier @ o_in_earlier.T == 0
    if others is None:
        linked = np.triu(linked, 1)
    i, j = np.nonzero(linked)
    if others is None:
        n = np.bincount(i, weights[j], len(keys)) + np.bincount(j, weights[i], len(keys))
    else:
        n = np.concatenate([np.bincount(i, o_weights[j], len(keys)), np.bincount(j, weights[i], len(o_keys))])
        keys, j = keys + o_keys, j + len(keys)
    onward = dict(connecting_links(keys, i, j))
    return [(k, int(c), onward.get(k, k)) for k, c in zip(keys, n, strict=True) if c]
