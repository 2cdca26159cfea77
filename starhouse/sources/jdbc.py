"""Raw extracts read from, and warehouse tables stored in, a database over JDBC.

The raw tables can live in a database schema (for example ``bronze``)
instead of Parquet files. Reads are split into parallel range scans on a
numeric column when the caller names one with its bounds; otherwise each
table is one scan. Column types are pinned with ``customSchema`` so the
database's type mapping cannot drift the declared schema, and a missing
column fails the read. The URL, credentials and driver come from the
caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ensure_checkpoint_dir
from .raw import SchemaMismatch
from .schemas import BRONZE


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read of one table: ``num_partitions`` range scans on ``column``."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def jdbc_options(url: str, table: str, schema_name: str | None = None,
                 properties: dict | None = None, split: RangeSplit | None = None,
                 fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options for one raw table."""
    if table not in BRONZE:
        raise ValueError(f"unknown raw table {table!r}; expected one of {list(BRONZE)}")
    options = {
        "url": url,
        "dbtable": f"{schema_name}.{table}" if schema_name else table,
        "fetchsize": str(fetch_size),
        "customSchema": ", ".join(
            f"{f.name} {f.dataType.simpleString().upper()}" for f in BRONZE[table].fields),
    }
    if split is not None:
        options.update({
            "partitionColumn": split.column,
            "lowerBound": str(split.lower_bound),
            "upperBound": str(split.upper_bound),
            "numPartitions": str(split.num_partitions),
        })
    options.update({k: str(v) for k, v in (properties or {}).items()})
    return options


@dataclass(frozen=True)
class RawDatabase:
    """Raw tables in a database schema, readable like a raw folder."""

    url: str
    schema_name: str | None = "bronze"
    properties: dict = field(default_factory=dict)
    splits: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        options = jdbc_options(self.url, table, self.schema_name, self.properties,
                               self.splits.get(table))
        df = spark.read.format("jdbc").options(**options).load()
        return declared_columns(df, table)


def _kind(of: T.DataType) -> str:
    """What a value means, whatever width or precision a database gives it."""
    if isinstance(of, T.IntegralType) or isinstance(of, T.DecimalType) and of.scale == 0:
        return "whole number"
    return "date" if isinstance(of, (T.DateType, T.TimestampType, T.TimestampNTZType)) else of.typeName()


def declared_columns(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of a raw table, by name in any case, in their declared types.

    A column that is missing, or holds another kind of value, fails the load:
    a cast could turn it into NULLs or wrong values unseen.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in BRONZE[table].fields
           if f.name not in stored or _kind(stored[f.name].dataType) != _kind(f.dataType)]
    if bad:
        raise SchemaMismatch(f"{table}: declared columns missing or mistyped: {', '.join(bad)}")
    return df.select(*[F.col(stored[f.name].name).cast(f.dataType).alias(f.name) for f in BRONZE[table].fields])


def jdbc_write_options(url: str, schema_name: str, table: str, properties: dict | None = None,
                       num_partitions: int | None = None,
                       batch_size: int = 10_000) -> dict[str, str]:
    """Writer options for replacing ``schema_name.table`` over JDBC.

    ``truncate`` keeps the existing table definition (types, keys, indexes)
    and replaces only its rows, which is how a full refresh of a database
    warehouse behaves; ``numPartitions`` caps concurrent connections.
    """
    options = {
        "url": url,
        "dbtable": f"{schema_name}.{table}",
        "truncate": "true",
        "batchsize": str(batch_size),
    }
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    options.update({k: str(v) for k, v in (properties or {}).items()})
    return options


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Silver, gold and report tables stored in database schemas over JDBC.

    Offers the ``read``, ``write`` and ``checkpoints`` methods the load
    functions use, so they can fill a database instead of Parquet folders.
    ``layer`` names the schema (``silver``, ``gold``; report layers become
    ``reports_<report>``). Checkpoints for dense keys go to
    ``checkpoint_root`` on shared storage.
    """

    spark: SparkSession
    url: str
    checkpoint_root: str
    properties: dict = field(default_factory=dict)
    num_partitions: int | None = None

    @staticmethod
    def schema_for(layer: str) -> str:
        return layer.replace("/", "_")

    def read(self, layer: str, table: str) -> DataFrame:
        options = {"url": self.url, "dbtable": f"{self.schema_for(layer)}.{table}"}
        options.update({k: str(v) for k, v in self.properties.items()})
        return self.spark.read.format("jdbc").options(**options).load()

    def write(self, df: DataFrame, layer: str, table: str, partition_by=None) -> int:
        if partition_by:
            raise ValueError("database tables are not written partitioned by column")
        obs = Observation(f"{layer}.{table}")
        options = jdbc_write_options(self.url, self.schema_for(layer), table,
                                     self.properties, self.num_partitions)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("jdbc").options(
            **options).mode("overwrite").save()
        return int(obs.get["rows"])

    def checkpoints(self) -> str:
        return ensure_checkpoint_dir(self.spark, self.checkpoint_root)
