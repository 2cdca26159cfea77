"""Reading the raw extracts against their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import join_path
from .schemas import BRONZE


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def raw_path(raw_dir: str, table: str) -> str:
    return join_path(raw_dir, f"{table}.parquet")


def column_report(table: str, stored: T.StructType) -> list[tuple]:
    """(table, column, declared type, present, type_ok) per declared column."""
    by_name = {f.name: f.dataType for f in stored.fields}
    rows = []
    for field in BRONZE[table].fields:
        present = field.name in by_name
        type_ok = present and by_name[field.name] == field.dataType
        rows.append((table, field.name, field.dataType.simpleString(), present, type_ok))
    return rows


def read_raw(spark: SparkSession, raw_dir: str, table: str, check: bool = True) -> DataFrame:
    """Read one raw table and project it onto its declared columns.

    The stored schema comes from the Parquet footers; a declared column that
    is missing or stored with another type fails the load, so a drifted
    extract never turns into silent NULLs. Only declared columns are
    selected, which lets the scan prune everything else.
    """
    if table not in BRONZE:
        raise ValueError(f"unknown raw table {table!r}; expected one of {list(BRONZE)}")
    df = spark.read.parquet(raw_path(raw_dir, table))
    if check:
        bad = [r for r in column_report(table, df.schema) if not r[4]]
        if bad:
            raise SchemaMismatch(
                f"{table}: declared columns missing or mistyped: "
                + ", ".join(f"{r[1]} {r[2]}" for r in bad)
            )
    return df.select(*[F.col(f.name) for f in BRONZE[table].fields])


class RawFolder:
    """Raw tables stored as ``<folder>/<table>.parquet``."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_raw(spark, self.folder, table)


def as_source(raw):
    """A folder path becomes a ``RawFolder``; objects with ``read`` pass through."""
    return RawFolder(raw) if isinstance(raw, str) else raw


def bronze_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per declared column: declared type, presence, type match and table rows.

    The column facts come from the file footers; the row counts are Spark
    aggregates over each table (answered from Parquet metadata), joined on
    the table name.
    """
    facts = []
    counts = []
    for table in BRONZE:
        stored = spark.read.parquet(raw_path(raw_dir, table))
        facts.extend(column_report(table, stored.schema))
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"))
    fact_df = spark.createDataFrame(
        facts,
        "table_name string, column_name string, declared_type string, "
        "present boolean, type_ok boolean",
    )
    count_df = reduce(DataFrame.unionByName, counts)
    return fact_df.join(F.broadcast(count_df), "table_name").select(
        "table_name", "column_name", "declared_type", "present", "type_ok", "rows"
    )
