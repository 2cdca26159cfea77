"""Exact percentiles of whole numbers for groups of any size.

Rows are first counted per distinct value. The counts of ranges of values then
tell which range a percentile lies in, and only that range's values are put in
order. So no task sorts a whole group: at most 65,536 ranges, or values of one
range, for 32-bit numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 16


def exact_percentiles(counts: DataFrame, group: str, value: str, n: str, percents: list[int]) -> DataFrame:
    """``group``, ``rows`` and ``p<percent>`` for each percent.

    ``counts`` has ``n`` rows for each value; values may repeat. Of a group's
    rows in ascending order, a percentile is the one at position
    ``percent * rows / 100``, rounded up, so it is a value that occurs. NULL
    values must be left out by the caller.
    """
    counts = counts.groupBy(group, value).agg(F.sum(n).alias("_n")).withColumn(
        "_range", F.shiftright(F.col(value).cast("long"), _RANGE_BITS))
    whole = Window.partitionBy(group)
    up_to = F.sum("_n").over(whole.orderBy("_range"))
    position = F.expr("(_percent * _rows + 99) div 100")
    ranges = (counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
              .withColumns({"_rows": F.sum("_n").over(whole), "_up_to": up_to})
              .withColumn("_percent", F.explode(F.array(*map(F.lit, percents))))
              .withColumn("_position", position)
              .where("_up_to - _n < _position and _position <= _up_to")
              .select(F.col(group).alias("_group"), F.col("_range").alias("_in"), "_rows", "_percent",
                      (F.col("_position") - F.col("_up_to") + F.col("_n")).alias("_place")))
    inside = counts.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in")))
    reached = F.sum("_n").over(Window.partitionBy(group, "_percent").orderBy(value))
    found = inside.withColumn("_reached", reached).where("_reached >= _place")
    return found.groupBy(group).agg(
        F.max("_rows").alias("rows"),
        *(F.min(F.when(F.col("_percent") == p, F.col(value))).alias(f"p{p}") for p in percents))
