"""Plan shape: no Python UDFs, pruned scans, pushed filters, partial group limits."""

from __future__ import annotations

import datetime as dt
import re

import pytest

import small_warehouse as sw
from starhouse.operators.lookup import fanout_left_join
from starhouse.plans import baskets, gold, kpi, loads, quality, silver
from starhouse.sources.raw import read_raw
from starhouse.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_by(df, column: str) -> list[str]:
    """The columns that each shuffle by ``column`` moves, when nothing is broadcast."""
    spark, limit = df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set(limit, before)
    return re.findall(rf"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({column}#", text)


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    raw = sw.write_raw(spark, str(tmp_path_factory.mktemp("raw")))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    loads.full_load(spark, raw, warehouse, as_of=sw.AS_OF,
                       load_ts=dt.datetime(2025, 1, 1))
    return raw, warehouse


def all_plans(spark, wh):
    raw, warehouse = wh
    g = loads.gold_tables(spark, warehouse)
    f, p, c = g["fact_sales"], g["dim_products"], g["dim_customers"]
    yield silver.silver_customers(read_raw(spark, raw, "crm_cust_info"))
    yield silver.silver_sales(read_raw(spark, raw, "crm_sales_details"))
    yield gold.resolve_keys(warehouse.read("silver", "crm_sales_details"), c, p,
                            detect_hot_keys=True)
    yield gold.star_view(f, p, c, detect_hot_keys=True)
    for name in ("kpi_sales_by_category", "kpi_top_products", "kpi_top5_categories",
                 "kpi_top_category", "kpi_sales_by_product_line", "product_revenue",
                 "top_products_per_category", "category_by_product_line",
                 "monthly_revenue_by_category"):
        yield getattr(kpi, name)(f, p)
    for name in ("kpi_sales_by_country", "kpi_top_customers", "kpi_sales_by_gender",
                 "kpi_sales_by_marital_status", "kpi_top_country", "kpi_top5_countries",
                 "top_customers_per_country", "sales_by_segment",
                 "monthly_revenue_by_country"):
        yield getattr(kpi, name)(f, c)
    for name in ("kpi_sales_over_time", "kpi_summary_totals", "kpi_monthly_revenue",
                 "customer_revenue", "order_totals", "approx_summary_totals"):
        yield getattr(kpi, name)(f)


def test_no_python_in_any_plan(spark, wh):
    for df in all_plans(spark, wh):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_kpi_scans_read_only_needed_columns(spark, wh):
    _, warehouse = wh
    g = loads.gold_tables(spark, warehouse)
    text = plan(kpi.kpi_sales_by_category(g["fact_sales"], g["dim_products"]))
    assert "ReadSchema: struct<product_key:int,sales_amount:int,quantity:int>" in text
    assert "ReadSchema: struct<product_key:int,category:string>" in text


def test_dated_kpis_push_the_filter_to_the_scan(spark, wh):
    _, warehouse = wh
    text = plan(kpi.kpi_monthly_revenue(warehouse.read("gold", "fact_sales")))
    assert "PushedFilters: [IsNotNull(order_date)]" in text


def test_dedup_and_top_k_per_group_limit_before_the_shuffle(spark, wh):
    raw, warehouse = wh
    dedup = plan(silver.silver_customers(read_raw(spark, raw, "crm_cust_info")))
    assert "WindowGroupLimit" in dedup and "Partial" in dedup
    g = loads.gold_tables(spark, warehouse)
    ranked = plan(kpi.top_products_per_category(g["fact_sales"], g["dim_products"]))
    assert "Partial" in ranked and "WindowGroupLimit" in ranked


def test_fact_keying_has_no_single_partition_exchange(spark, wh):
    _, warehouse = wh
    g = loads.gold_tables(spark, warehouse)
    resolved = gold.resolve_keys(warehouse.read("silver", "crm_sales_details"),
                                 g["dim_customers"], g["dim_products"], detect_hot_keys=True)
    assert "SinglePartition" not in plan(resolved)


def test_joins_never_plan_pairs(spark, wh):
    raw, warehouse = wh
    g = loads.gold_tables(spark, warehouse)
    sales = warehouse.read("silver", "crm_sales_details")
    cmap = gold.customer_key_map(g["dim_customers"])
    pmap = gold.product_key_map(g["dim_products"])
    frames = [
        gold.resolve_with_maps(sales, cmap, pmap, hot=({1: 4}, {"R1": 4, None: 2})),
        gold.unknown_key_lines(sales, cmap, pmap, hot=({}, {})),
        fanout_left_join(warehouse.read("silver", "crm_cust_info").drop("dwh_create_date"),
                         warehouse.read("silver", "erp_cust_az12").drop("dwh_create_date"),
                         "cst_key", "cid"),
    ]
    for df in frames:
        text = plan(df)
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, text


def test_fact_load_moves_no_product_number_by_customer(spark, wh):
    _, warehouse = wh
    keyed = gold.resolve_with_maps(warehouse.read("silver", "crm_sales_details"), *loads.stored_key_maps(warehouse),
                                   hot=({}, {}))
    moved = shuffled_by(gold.fact_rows(keyed), "sls_cust_id")
    assert moved and not any("sls_prd_key" in columns for columns in moved)


def test_profile_moves_each_value_without_its_columns_names(spark, wh):
    raw, _ = wh
    text = plan(quality.raw_data_profile({"crm_prd_info": read_raw(spark, raw, "crm_prd_info")}))
    assert re.search(r"hashpartitioning\(nth#\d+, value#\d+", text), text


def test_lines_of_a_product_in_most_orders_are_spread(spark):
    fact = spark.range(4000).selectExpr("concat('o', id) AS order_number", "int(if(id % 4 = 0, id % 50, 99)) AS product_key")
    text = plan(baskets.usual_lines(fact, 5))
    assert "_salt" in text, text


def test_star_view_moves_no_product_attributes_by_customer(spark, wh):
    g = loads.gold_tables(spark, wh[1])
    view = gold.star_view(g["fact_sales"], g["dim_products"], g["dim_customers"], detect_hot_keys=False)
    moved = shuffled_by(view, "customer_key")
    assert moved and not any("product_name" in columns for columns in moved)
