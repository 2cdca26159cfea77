"""Per-group "next row" lookups that stay balanced when one group is huge.

A plain ``lead()`` window puts each group in one task, so a group holding a
third of the rows (or all NULL keys, which form one group) would run on one
core. Here the rows are laid out in global (group, order) order over range
partitions (see ``layout``), ``lead()`` runs per (partition, group) slice,
and the last row of a slice that continues into the next non-empty
partition takes the first row of that partition. Those first rows form a
table with one row per partition, bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .layout import ORIGIN, PID, POS, sorted_layout
from .ordering import Key, columns


def next_in_group(
    df: DataFrame,
    group_cols: list[str],
    order_keys: list[Key],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the next row in the group, else NULL.

    Groups compare NULL-safely (all NULL keys form one group). Rows are
    ordered by ``order_keys``; rows tied on every order key are ordered
    arbitrarily among themselves.
    """
    group_keys = [Key(g) for g in group_cols]
    laid = sorted_layout(df, group_keys + list(order_keys), num_partitions)

    slice_window = Window.partitionBy(PID, *group_cols).orderBy(
        *columns(order_keys), F.col(ORIGIN).asc()
    )
    within = laid.withColumns({
        "_next": F.lead(value_col).over(slice_window),
        "_is_last": F.lead(F.lit(True)).over(slice_window).isNull(),
    })

    # First row of every non-empty partition, then the first row of the next
    # non-empty partition for each: one row per partition.
    firsts = laid.where(F.col(POS) == 0).select(
        PID, *[F.col(g).alias(f"_f_{g}") for g in group_cols],
        F.col(value_col).alias("_f_value"),
    )
    following = Window.orderBy(PID)
    carry = firsts.select(
        PID,
        *[F.lead(f"_f_{g}").over(following).alias(f"_n_{g}") for g in group_cols],
        F.lead("_f_value").over(following).alias("_n_value"),
        F.lead(F.lit(True)).over(following).alias("_n_exists"),
    )

    joined = within.join(F.broadcast(carry), PID, "left")
    same_group = F.coalesce(F.col("_n_exists"), F.lit(False))
    for g in group_cols:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_n_{g}"))
    out = joined.withColumn(
        out_col,
        F.when(F.col("_is_last") & same_group, F.col("_n_value"))
        .when(~F.col("_is_last"), F.col("_next")),
    )
    helper = [PID, POS, ORIGIN, "_next", "_is_last", "_n_value", "_n_exists"] + [
        f"_n_{g}" for g in group_cols
    ]
    return out.drop(*helper)
