"""Scores that deal rows into equal groups by value, without sorting the rows in one task.

A row's score depends only on how many rows have a smaller value. Rows are
therefore counted per distinct value first, the values are laid out in order
over many range partitions (see ``layout``), and running counts tell where each
score begins. What is left is one lowest value for each score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .layout import PID, POS, sorted_layout
from .ordering import Key, asc

_LOWEST = -(1 << 63)


def share_scores(df: DataFrame, scores: dict[str, str], groups: int = 5) -> DataFrame:
    """Add a score from 1 to ``groups`` for each whole-number column.

    ``scores`` maps column names to the names of their scores. A score is
    ``1 + floor(groups * smaller / rows)``, where ``smaller`` counts the rows with a
    strictly smaller value; NULL is smaller than every number.
    """
    values = F.array(*[F.coalesce(F.col(c).cast("long"), F.lit(_LOWEST)) for c in scores])
    counts = df.select(F.posexplode(values).alias("_column", "_value")).groupBy(
        "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    laid = sorted_layout(counts, [asc("_column"), Key("_value")])
    total = (laid.agg(F.sum("_n")).first()[0] or 0) // len(scores)

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid.groupBy(PID).agg(F.sum("_n").alias("_sum")).select(
        PID, F.sum("_sum").over(earlier.orderBy(PID)).alias("_offset"))
    within = F.sum("_n").over(earlier.partitionBy(PID).orderBy(POS))
    smaller = laid.withColumn("_within", within).join(F.broadcast(offsets), PID).select(
        "_column", "_value", (F.coalesce("_offset", F.lit(0)) + F.coalesce("_within", F.lit(0))
                              - F.col("_column") * F.lit(total)).alias("_smaller"))
    score = F.expr(f"_smaller * {groups} div {max(total, 1)} + 1")
    # At most ``groups`` rows for each column.
    lowest = smaller.groupBy("_column", score.alias("_score")).agg(
        F.min("_value").alias("_from")).orderBy("_column", "_score").collect()

    out = df
    for i, (column, name) in enumerate(scores.items()):
        value, scored = F.coalesce(F.col(column).cast("long"), F.lit(_LOWEST)), F.lit(1)
        for row in lowest:
            if row["_column"] == i:
                scored = F.when(value >= F.lit(row["_from"]), F.lit(int(row["_score"]))).otherwise(scored)
        out = out.withColumn(name, scored)
    return out
