"""Properties: column rules against plain Python, and warehouse invariants."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.functions import dates, measures, text
from starhouse.plans import kpi, loads
from starhouse.plans import queries as q

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
ALPHABET = st.sampled_from(list(" \t\r\n\xa0 　-_abcMSFmsfÉéTrRXxü12") +
                           ["NAS", "nas", "DE", "US", "USA", "MALE", "female"])
TEXT = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join))


def run(spark, values, rule, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def py_decode(v, table):
    return "n/a" if v is None else table.get(v.strip().upper(), "n/a")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_text_rules_match_python(spark, values):
    assert run(spark, values, text.strip) == [None if v is None else v.strip() for v in values]
    for rule, table in ((text.decode_marital_status, text.MARITAL_STATUS),
                        (text.decode_crm_gender, text.CRM_GENDER),
                        (text.decode_erp_gender, text.ERP_GENDER),
                        (text.decode_product_line, text.PRODUCT_LINE)):
        assert run(spark, values, rule) == [py_decode(v, table) for v in values]

    def country(v):
        s = None if v is None else v.strip()
        return "n/a" if not s else text.COUNTRY.get(s, s)

    assert run(spark, values, text.normalize_country) == [country(v) for v in values]
    assert run(spark, values, text.strip_id_prefix) == [
        None if v is None else (v[3:] if v.startswith("NAS") else v) for v in values]
    assert run(spark, values, text.strip_id_dashes) == [
        None if v is None else v.replace("-", "") for v in values]
    assert run(spark, values, text.derive_category_id) == [
        None if v is None else (v[:5].replace("-", "_") if len(v) >= 5 else v) for v in values]
    assert run(spark, values, text.derive_product_number) == [
        None if v is None else (v[6:] if len(v) > 6 else v) for v in values]


def py_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


INTS = st.one_of(st.none(), st.integers(-99999999, 99999999),
                 st.integers(19000101, 20991231), st.sampled_from([0, 20240229, 20230229]))


@SETTINGS
@given(st.lists(INTS, min_size=1, max_size=80))
def test_date_parse_matches_python(spark, values):
    assert run(spark, values, dates.parse_yyyymmdd, "int") == [py_date(v) for v in values]


SMALL = st.one_of(st.none(), st.integers(-3000, 3000))


@SETTINGS
@given(st.lists(st.tuples(SMALL, SMALL), min_size=1, max_size=60))
def test_measure_repair_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, q int, p int")
    got = [tuple(r) for r in df.orderBy("i").select(
        measures.repaired_amount("q", "p"), measures.repaired_price("q", "p")).collect()]
    want = []
    for qty, price in pairs:
        qv, pv = qty or 0, price or 0
        amount = qv * abs(pv)
        if price is None or price <= 0:
            fixed = amount // qv if qv != 0 else 0
        else:
            fixed = price
        want.append((amount, fixed))
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_dir):
    raw_dir = os.path.join(data_dir, request.param)
    if not os.path.isdir(raw_dir):
        pytest.skip(f"{raw_dir} missing")
    wh = q.built_warehouse(spark, raw_dir)
    return raw_dir, wh


def test_one_silver_row_per_customer_id(built):
    _, wh = built
    customers = wh.read("silver", "crm_cust_info")
    assert customers.count() == customers.select("cst_id").distinct().count()
    assert customers.where(F.col("cst_id").isNull()).count() == 0


def test_loaded_plus_skipped_equals_input(built):
    _, wh = built
    assert (wh.read("gold", "fact_sales").count() + wh.read("gold", "rejected_sales").count()
            == wh.read("silver", "crm_sales_details").count())


def test_dimension_keys_are_one_to_n(built):
    _, wh = built
    for table, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        keys = sorted(r[0] for r in wh.read("gold", table).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_unlimited_totals_equal_the_headline_total(built):
    _, wh = built
    g = loads.gold_tables(wh.spark, wh)
    f, p, c = g["fact_sales"], g["dim_products"], g["dim_customers"]
    total = kpi.kpi_summary_totals(f).first().total_revenue
    for df, col in ((kpi.kpi_sales_by_category(f, p), "total_sales"),
                    (kpi.kpi_sales_by_gender(f, c), "total_sales"),
                    (kpi.kpi_sales_by_product_line(f, p), "total_sales"),
                    (kpi.kpi_sales_by_marital_status(f, c), "total_sales"),
                    (kpi.customer_revenue(f), "total_sales"),
                    (kpi.order_totals(f), "total_amount"),
                    (kpi.sales_by_segment(f, c), "total_sales"),
                    (kpi.category_by_product_line(f, p), "total_sales")):
        assert df.agg(F.sum(col)).first()[0] == total
    # Lines without an order number roll up into one NULL order, which the
    # distinct count of order numbers leaves out.
    null_orders = 1 if f.where(F.col("order_number").isNull()).limit(1).count() else 0
    assert kpi.order_totals(f).count() == (kpi.kpi_summary_totals(f).first().total_orders
                                           + null_orders)


def test_results_do_not_depend_on_partitioning(spark, built, tmp_path):
    raw_dir, wh = built
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = loads.full_load(spark, raw_dir, str(tmp_path / "wh3"), load_ts=dt.datetime(
            2025, 1, 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r[2] for r in other.rows] == [
        wh.read(layer, t).count() for layer, t, _ in other.rows]
    for layer, table in (("gold", "dim_customers"), ("gold", "dim_products"),
                         ("gold", "fact_sales"), ("gold", "rejected_sales")):
        a = wh.read(layer, table).drop("sale_key", "dwh_create_date")
        b = spark.read.parquet(str(tmp_path / "wh3" / layer / table)).drop(
            "sale_key", "dwh_create_date")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
