"""Globally sorted, range-partitioned layouts with a stable partition map.

Several operators need a global order without funnelling the data through
one task: dense ordered keys and "next row in the group" lookups. Both use
the same layout:

1. Tag each input row with a row-origin id, used as the last sort column.
   Rows equal in every sort column (for example many copies of one row) can
   then be spread over several range partitions instead of one.
2. ``repartitionByRange`` on the sort columns and sort within partitions, so
   partition ``p`` holds a contiguous, sorted slice of the global order.
3. ``checkpoint()`` into the session's checkpoint folder. Range bounds come
   from sampling and could differ on recomputation; the checkpoint fixes
   which row sits in which partition and at which position, and cuts the
   lineage so a lost executor re-reads the checkpoint instead of re-running
   the shuffle.
4. Read each row's partition and position within it
   (``monotonically_increasing_id`` is ``partition << 33 | position``).

Per-partition summaries (counts, first rows) have one row per partition,
so their size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import columns

PID = "_pid"
POS = "_pos"
ORIGIN = "_origin"

_POSITION_BITS = 33


def sorted_layout(df: DataFrame, keys, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys``; add ``_pid`` and ``_pos``.

    Without ``num_partitions`` adaptive execution sizes the partitions from
    the data: it may merge adjacent ranges, which keeps the global order.
    Requires a checkpoint folder on the session (see
    ``config.ensure_checkpoint_dir``).
    """
    order = columns(keys) + [F.col(ORIGIN).asc()]
    tagged = df.withColumn(ORIGIN, F.monotonically_increasing_id())
    ranged = (tagged.repartitionByRange(num_partitions, *order) if num_partitions
              else tagged.repartitionByRange(*order))
    staged = ranged.sortWithinPartitions(*order)
    fixed = staged.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    return fixed.withColumns({
        PID: F.spark_partition_id(),
        POS: mono - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS),
    })
