"""Which tokens of two tokenizers stand for each other, counted over a whole corpus.

Every document links ids of tokenizer A with ids of tokenizer B (see
``alignment``). A pair's count is the number of documents that link it. Far more
(pair, document) records arise than a task can hold, so they are counted
externally:

1. Each task sorts its records into runs, parted by the A id's remainder
   (``RADICES`` parts) and compressed with zstandard. They are stored once.
2. Per part, a k-way heap merge adds up each pair's documents over all runs, up
   to ``FAN_IN`` runs at a time. Keys come out A id first, so the last merge
   knows each A id's highest count as soon as it reaches the next one.
3. The counts then stream past the stored runs, part by part. Each run adds up
   what its documents' links are worth; only these sums go back to the documents.

A pair or A id that occurs in every document has one entry per run in step 2,
and in step 3 its part's runs are dealt over several tasks, each of which gets
the part's counts. A part has at most (ids of A) x (ids of B) / RADICES pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.config import join_path

from .alignment import AlignedTexts, Aligner
from .memory import hold
from .shipping import share_code
from .token_counts import slices
from .tokenizer import read_definition

RADICES = 16
FAN_IN = 64
RUNS_PER_TASK = 32
RUN_RECORDS = 1 << 21
_RUN_BITS = 33
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_RUN = "run long, radix int, n_docs int, pairs binary, sizes binary, docs binary, weights binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on as compressed bytes."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(-1)


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


class RunWriter:
    """Collects the (text, pair, occurrences) records of one run."""

    def __init__(self, run: int):
        self.run, self.n_docs, self.n_records = run, 0, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, aligned: AlignedTexts) -> np.ndarray:
        """Take the links of some texts; returns each text's number in the run."""
        numbers = self.n_docs + np.arange(len(aligned.n_a))
        self.parts.append((aligned.pairs, numbers[aligned.texts], aligned.weights))
        self.n_docs += len(numbers)
        self.n_records += len(aligned.pairs)
        return numbers

    def rows(self) -> Iterator[tuple]:
        """The sorted run, one row per radix that occurs."""
        pairs, docs, weights = map(np.concatenate, zip(*self.parts, strict=True))
        radix = (pairs >> 32) % RADICES
        order = np.lexsort((docs, pairs, radix))
        bounds = np.searchsorted(radix[order], np.arange(RADICES + 1))
        for k, rows in enumerate(np.split(order, bounds[1:-1])):
            if len(rows):
                found, first = np.unique(pairs[rows], return_index=True)
                sizes = np.diff(first, append=len(rows))
                # Documents ascend within a pair; the first one of each pair is stored as it is.
                steps = _steps(docs[rows])
                steps[first] = docs[rows][first]
                yield (self.run, k, self.n_docs, pack(_steps(found)), pack(sizes), pack(steps), pack(weights[rows]))


def link_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: how its tokens by two tokenizers relate, and how usual that is.

    Columns: id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs
    of tokens that share a group), ``n_best`` (links whose count is the highest
    that their A id has anywhere), ``count_sum`` (counts of all links) and
    ``groups_sha256``. Texts that are NULL, empty or not spelled out by their
    tokens have zeros and an empty digest. Every row counts as a document, also
    repeated ones and those with a NULL id. Other columns are not read.
    ``folder`` must be new and on storage that all executors share.
    """
    spark = docs.sparkSession
    share_code(spark)
    with open(model_path, "rb") as f:
        files = spark.sparkContext.broadcast((read_definition(tokenizer_path), f.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    fields = [("id", rows.schema["id"].dataType), ("doc", T.LongType()), *((c, T.LongType()) for c in _COUNTS),
              ("groups_sha256", T.StringType())]
    schema = T.StructType([T.StructField(*f) for f in fields] + T._parse_datatype_string(_RUN).fields)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = hold(f"aligner {hash(files.value)}", lambda: Aligner(*files.value))
        writer = RunWriter(TaskContext.get().partitionId() << _RUN_BITS)
        for batch in batches:
            doc_ids, start = batch.column(0), 0
            for texts in slices(batch.column(1)):
                aligned = aligner.align(texts)
                numbers = writer.add(aligned)
                yield _doc_rows(doc_ids.slice(start, len(texts)), aligned, numbers, writer.run)
                start += len(texts)
                if writer.n_records >= RUN_RECORDS:
                    yield from _run_rows(writer, doc_ids.type)
                    writer = RunWriter(writer.run + 1)
        if writer.n_records:
            yield from _run_rows(writer, doc_ids.type)

    rows.mapInArrow(align, schema).write.parquet(join_path(folder, "aligned"))
    stored = spark.read.parquet(join_path(folder, "aligned"))
    aligned = stored.where(F.col("radix").isNull()).select("run", *(f for f, _ in fields))
    runs = stored.where(F.col("radix").isNotNull())
    sums = _stream_back(runs, _count_pairs(runs))
    return (aligned.join(sums, ["run", "doc"], "left")
            .select(F.col("id").alias(id_col), *_COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def _doc_rows(ids: pa.Array, aligned: AlignedTexts, numbers: np.ndarray, run: int) -> pa.RecordBatch:
    columns = {"id": ids, "doc": pa.array(numbers), **{c: pa.array(getattr(aligned, c)) for c in _COUNTS},
               "groups_sha256": pa.array(aligned.digests, pa.string()), "run": pa.array(np.full(len(ids), run))}
    return _filled(columns, ids.type, len(ids))


def _run_rows(writer: RunWriter, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["run", "radix", "n_docs", "pairs", "sizes", "docs", "weights"]
    for row in writer.rows():
        yield _filled({n: pa.array([v], _stored(id_type).field(n).type) for n, v in zip(names, row, strict=True)},
                      id_type, 1)


def _stored(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("id", id_type), ("doc", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()),
        ("run", pa.int64()), ("radix", pa.int32()), ("n_docs", pa.int32()),
        *((c, pa.binary()) for c in ("pairs", "sizes", "docs", "weights"))])


def _filled(columns: dict[str, pa.Array], id_type: pa.DataType, n: int) -> pa.RecordBatch:
    schema = _stored(id_type)
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _count_pairs(runs: DataFrame) -> DataFrame:
    """``radix``, ``pairs``, ``counts``, ``best``: every pair's documents, and whether its A id has no higher count."""
    level = runs.select("run", "radix", "pairs", F.col("sizes").alias("counts"))
    widest = runs.agg(F.count_distinct("run")).first()[0]
    while widest > FAN_IN:
        widest = -(-widest // FAN_IN)
        level = (level.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(widest))).groupBy("run", "radix")
                 .applyInArrow(_merge, "run long, radix int, pairs binary, counts binary").checkpoint())
    return level.groupBy("radix").applyInArrow(_merge_last, "radix int, pairs binary, counts binary, best binary")


def merged(table: pa.Table) -> Iterator[tuple[int, int]]:
    """(pair, documents) in order, by a heap merge of the runs in ``table``."""
    runs = [zip(np.cumsum(unpack(p)).tolist(), unpack(n).tolist(), strict=True) for p, n in
            zip(table["pairs"].to_pylist(), table["counts"].to_pylist(), strict=True)]
    for pair, same in groupby(heapq.merge(*runs), key=itemgetter(0)):
        yield pair, sum(n for _, n in same)


def _merge(key: tuple, table: pa.Table) -> pa.Table:
    pairs, counts = zip(*merged(table), strict=True)
    return pa.table({"run": [key[0].as_py()], "radix": pa.array([key[1].as_py()], pa.int32()),
                     "pairs": [pack(_steps(np.array(pairs)))], "counts": [pack(np.array(counts))]})


def _merge_last(key: tuple, table: pa.Table) -> pa.Table:
    pairs, counts, best = [], [], []
    for _, links in groupby(merged(table), key=lambda link: link[0] >> 32):
        found, n = zip(*links, strict=True)
        highest = max(n)
        pairs += found
        counts += n
        best += [c == highest for c in n]
    return pa.table({"radix": pa.array([key[0].as_py()], pa.int32()), "pairs": [pack(_steps(np.array(pairs)))],
                     "counts": [pack(np.array(counts))], "best": [pack(np.array(best))]})


def _stream_back(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``run``, ``doc``, ``n_best``, ``count_sum`` for every document of a run."""
    tasks = -(-runs.agg(F.count_distinct("run")).first()[0] // RUNS_PER_TASK)
    empty = F.lit(None)
    tables = counts.select("radix", F.explode(F.sequence(F.lit(0), F.lit(max(tasks, 1) - 1))).alias("part"),
                           empty.cast("long").alias("run"), empty.cast("int").alias("n_docs"), "pairs", "counts",
                           "best", empty.cast("binary").alias("docs"), empty.cast("binary").alias("weights"))
    stored = runs.select("radix", F.pmod(F.xxhash64("run"), F.lit(max(tasks, 1))).cast("int").alias("part"), "run",
                         "n_docs", "pairs", F.col("sizes").alias("counts"), empty.cast("binary").alias("best"),
                         "docs", "weights")
    # A part's counts, whose run is NULL, come before the runs that they are for.
    dealt = tables.unionByName(stored).repartition("radix", "part").sortWithinPartitions("radix", "part", "run")
    parts = dealt.mapInArrow(_sums_of_runs, "run long, n_best binary, count_sum binary")
    return parts.groupBy("run").applyInArrow(_sums_of_docs, "run long, doc long, n_best long, count_sum long")


def _sums_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = counts = best = None
    for batch in batches:
        for row in range(len(batch)):
            r = {n: batch.column(k)[row].as_py() for k, n in enumerate(batch.schema.names)}
            pairs, sizes = np.cumsum(unpack(r["pairs"])), unpack(r["counts"])
            if r["run"] is None:
                known, counts, best = pairs, sizes, unpack(r["best"])
                continue
            at = np.searchsorted(known, pairs)
            docs, weights = _absolute(unpack(r["docs"]), sizes), unpack(r["weights"])
            sums = []
            for worth in (best, counts):
                total = np.zeros(r["n_docs"], np.int64)
                np.add.at(total, docs, weights * np.repeat(worth[at], sizes))
                sums.append(pack(total))
            yield pa.RecordBatch.from_arrays([pa.array([r["run"]]), *(pa.array([s]) for s in sums)],
                                             ["run", "n_best", "count_sum"])


def _absolute(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Document numbers from the steps within each pair."""
    total = np.cumsum(steps)
    first = np.cumsum(sizes) - sizes
    return total - np.repeat(total[first] - steps[first], sizes)


def _sums_of_docs(key: tuple, table: pa.Table) -> pa.Table:
    n_best, count_sum = (sum(map(unpack, table[c].to_pylist())) for c in ("n_best", "count_sum"))
    return pa.table({"run": np.full(len(n_best), key[0].as_py()), "doc": np.arange(len(n_best)),
                     "n_best": n_best, "count_sum": count_sum})
