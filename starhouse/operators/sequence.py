"""Dense ordered surrogate keys (1..N without gaps) at any scale.

A global ``row_number()`` with an empty partition spec moves every row into
one task. Instead the rows are laid out in global order over many range
partitions (see ``layout``), each partition's row count is taken (one row
per partition), the counts become starting offsets, and every row's key is
its partition's offset plus its position in the partition. The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .layout import ORIGIN, PID, POS, sorted_layout


def dense_key(
    df: DataFrame,
    keys,
    key_name: str,
    key_type: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N in the order of ``keys``.

    Rows that tie on every key column take consecutive numbers in an
    unspecified order among themselves; callers order by enough columns
    that tied rows are identical, which makes the output deterministic.
    """
    laid = sorted_layout(df, keys, num_partitions)
    counts = laid.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    # Offsets over at most num_partitions rows: a single-partition window
    # here is bounded by the partition count.
    offsets = counts.select(
        PID,
        (F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = laid.join(F.broadcast(offsets), PID).withColumn(
        key_name, (F.col("_offset") + F.col(POS) + F.lit(1)).cast(key_type)
    )
    return numbered.drop(PID, POS, ORIGIN, "_offset")
