"""Raw columns of the wrong type are rejected, and files of equal names kept apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starhouse.plans import quality
from starhouse.sources.jdbc import declared_columns
from starhouse.sources.raw import SchemaMismatch
from starhouse.sources.schemas import BRONZE


def test_database_columns_of_another_kind_are_rejected(spark):
    rows = spark.createDataFrame([], BRONZE["crm_cust_info"])
    wide = rows.select(*[F.col(c).alias(c.upper()) for c in rows.columns]).withColumn(
        "CST_ID", F.col("CST_ID").cast("decimal(20,0)")).withColumn(
        "CST_CREATE_DATE", F.col("CST_CREATE_DATE").cast("timestamp"))
    assert declared_columns(wide, "crm_cust_info").schema.simpleString() == rows.schema.simpleString()
    for wrong in (rows.withColumn("cst_create_date", F.lit("2024-01-01")), rows.withColumn("cst_id", F.lit("7")),
                  rows.withColumn("cst_id", F.lit(1.5)), rows.drop("cst_key")):
        with pytest.raises(SchemaMismatch, match="missing or mistyped"):
            declared_columns(wrong, "crm_cust_info")


def test_late_lines_of_files_with_equal_names(spark, tmp_path):
    table = tmp_path / "crm_sales_details.parquet"
    schema = BRONZE["crm_sales_details"]
    for part, days in (("part=1", [20240105, 20240103]), ("part=2", [20240104, 20240106])):
        rows = [tuple({"sls_order_dt": d}.get(c) for c in schema.names) for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "one"), mode="overwrite")
        (table / part).mkdir(parents=True)
        next((tmp_path / "one").glob("*.parquet")).rename(table / part / "lines.parquet")
    late = quality.late_sales_lines(spark, str(tmp_path)).collect()
    assert {(r["order_date"], r["latest_earlier_date"]) for r in late} == {
        (dt.date(2024, 1, 3), dt.date(2024, 1, 5)), (dt.date(2024, 1, 4), dt.date(2024, 1, 5))}
    spark.createDataFrame([("x",)], "sls_order_dt string").write.parquet(str(tmp_path / "odd/crm_sales_details.parquet"))
    with pytest.raises(SchemaMismatch):
        quality.late_sales_lines(spark, str(tmp_path / "odd"))
