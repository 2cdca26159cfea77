"""Every query with a SQL statement, against DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

import frames
from starhouse.plans import queries as q
from starhouse.plans import warehouse_sql as sql
from starhouse.streaming import sales_stream

NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL"))
DROP = ("dwh_create_date", "sale_key")
ORDERED = {"kpi_sales_by_category", "kpi_sales_by_country", "kpi_sales_over_time",
           "kpi_top_products", "kpi_top_customers", "kpi_sales_by_gender",
           "kpi_sales_by_product_line", "kpi_top5_categories", "kpi_top5_countries",
           "kpi_monthly_revenue", "ad_hoc_gold_query"}
STREAMS = {"stream_silver_sales": "SILVER_SALES_SQL", "stream_fact_sales": "FACT_SALES_SQL",
           "stream_monthly_revenue": "KPI_MONTHLY_REVENUE_SQL"}


def raw_dirs(data_dir):
    dirs = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


def check(spark, raw_dir, fn, statement, ordered=False):
    con = frames.duck(raw_dir)
    cs, a = frames.rows_of_spark(fn(spark, raw_dir), DROP)
    cd, b = frames.rows_of_duck(con, statement, DROP)
    assert cs == cd
    assert frames.same_rows(a, b, ordered=ordered), frames.diff(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, folder, name):
    raw_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(raw_dir):
        pytest.skip(f"{raw_dir} missing")
    check(spark, raw_dir, getattr(q, name), getattr(sql, name.upper() + "_SQL"),
          ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_batch_sql(spark, data_dir, name):
    raw_dir = os.path.join(data_dir, "sf0.01")
    check(spark, raw_dir, getattr(sales_stream, name), getattr(sql, STREAMS[name]))
