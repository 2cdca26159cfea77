"""Warehouse layout: one Parquet folder per table under a layer folder.

``<root>/silver/<table>``, ``<root>/gold/<table>`` and
``<root>/reports/<report>/<table>``. Writes replace a table as a whole
(``mode("overwrite")``), so a rerun never accumulates rows and files left by
a stopped run are discarded. Overwriting Parquet is not transactional: while
a table is being replaced readers may see it empty, but once the write
commits it holds exactly the new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, join_path


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``; ``fmt`` is ``parquet`` (default) or ``csv`` with a header."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        return join_path(self.root, layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if self.fmt == "csv":
            reader = reader.option("header", "true").option("inferSchema", "true")
        return reader.load(self.path(layer, table))

    def write(self, df: DataFrame, layer: str, table: str, partition_by=None) -> int:
        """Replace ``layer.table`` with ``df`` and return the rows written.

        The count is observed during the write itself, so no second pass
        over the data is needed.
        """
        return self._store(df, layer, table, "overwrite", partition_by)

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Add the rows of ``df`` to a stored table and return how many they are."""
        return self._store(df, layer, table, "append")

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has been stored."""
        try:
            self.read(layer, table)
        except AnalysisException:  # no such folder, or no file that a write has committed
            return False
        return True

    def _store(self, df: DataFrame, layer: str, table: str, mode: str, partition_by=None) -> int:
        obs = Observation(f"{layer}.{table}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(self.fmt)
        if self.fmt == "csv":
            writer = writer.option("header", "true")
        else:
            writer = writer.option("compression", "zstd")  # about a third smaller than Spark's default
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, table))
        return int(obs.get["rows"])

    def checkpoints(self) -> str:
        """Checkpoint folder: the session's, else one inside this warehouse."""
        return ensure_checkpoint_dir(self.spark, join_path(self.root, "_checkpoints"))
