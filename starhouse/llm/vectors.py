"""Reading vector columns into blocks that tasks work on with numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BYTES = 16


def common_length(table: DataFrame, vector_col: str) -> int:
    """The length that most vectors have; 0 if there are none."""
    sizes = table.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count()
    common = sizes.orderBy(F.desc("count"), "n").first()
    return common["n"] if common else 0


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> DataFrame:
    """Every row's ``id``, and ``key`` and ``vector`` (little-endian doubles) if it can be compared.

    Both are NULL for a vector that is NULL, all zero, has a NULL or non-finite
    component, or another length than ``length`` (by default, that of most
    vectors). Equal vectors have equal keys.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = common_length(table, vector_col) if length is None else length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for v in batch.column(1):
                x = v.values.to_numpy(zero_copy_only=False) if v.is_valid and len(v.values) == length else None
                packed.append(x.astype("<f8").tobytes() if x is not None and np.isfinite(x).all() and x.any() else None)
            keys = [p and hashlib.md5(p, usedforsecurity=False).digest() for p in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())], schema.names)

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("key", T.BinaryType()), T.StructField("vector", T.BinaryType())])
    return rows.mapInArrow(pack, schema)


def first_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Distinct ``key`` and ``vector`` of a start of the key order: some twice ``size`` rows, or all if fewer.

    Keys are hashes, so a bound on them cuts off a known share. However many
    partitions the table has, no more than these rows are left to sort and send.
    """
    usable = vectors.where("key is not null").select("key", "vector")
    different = usable.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    if different > 2 * size:
        bound = (2 ** 64 * 2 * size // different).to_bytes(8, "big")
        usable = usable.where(F.col("key") < F.lit(bound))
    return usable.distinct()


def sample_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` distinct vectors, the first in the order of their keys (a hash)."""
    rows = first_vectors(vectors, size).orderBy("key").limit(size).collect()
    return np.array([np.frombuffer(r["vector"], "<f8") for r in rows])


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
