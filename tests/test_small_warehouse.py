"""The whole model on the hand-sized data set, against known results."""

from __future__ import annotations

import datetime as dt

import pytest

import small_warehouse as sw
from starhouse.plans import gold, kpi, loads
from starhouse.sources.warehouse import Warehouse

LOAD_TS = dt.datetime(2025, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    raw = sw.write_raw(spark, str(tmp_path_factory.mktemp("raw")))
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    result = loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    return raw, wh, result


def rows(df, drop=("dwh_create_date", "sale_key")):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()]


def test_load_counts(loaded):
    _, _, result = loaded
    assert result.rows == [
        ("silver", "crm_cust_info", 4), ("silver", "crm_prd_info", 5),
        ("silver", "crm_sales_details", 8), ("silver", "erp_cust_az12", 3),
        ("silver", "erp_loc_a101", 4), ("silver", "erp_px_cat_g1v2", 2),
        ("gold", "dim_customers", 5), ("gold", "dim_products", 4), ("gold", "fact_sales", 5),
    ]
    assert result.orphans == {"skipped": 3, "missing_customers": 2, "missing_products": 1}


def test_silver_products_end_dates(loaded):
    _, wh, _ = loaded
    ends = {r.prd_id: r.prd_end_dt for r in wh.read("silver", "crm_prd_info").collect()}
    assert ends == {10: dt.date(2023, 6, 30), 11: None, 20: None, 30: None, 31: None}


def test_dimensions(loaded):
    _, wh, _ = loaded
    assert sorted(rows(wh.read("gold", "dim_customers"))) == sw.DIM_CUSTOMERS
    assert sorted(rows(wh.read("gold", "dim_products"))) == sw.DIM_PRODUCTS


def test_fact_and_load_stamp(loaded):
    _, wh, _ = loaded
    fact = wh.read("gold", "fact_sales")
    assert sorted(rows(fact), key=repr) == sorted(sw.FACT, key=repr)
    assert {r.dwh_create_date for r in fact.select("dwh_create_date").collect()} == {LOAD_TS}
    keys = [r.sale_key for r in fact.collect()]
    assert len(set(keys)) == len(keys) and None not in keys


def test_rejected_and_orphans(loaded):
    _, wh, _ = loaded
    rejected = wh.read("gold", "rejected_sales")
    got = sorted((r.sls_ord_num, r.reason) for r in rejected.collect())
    assert got == [("SO5", "unknown_customer"), ("SO6", "unknown_product"),
                   ("SO7", "unknown_customer")]
    report = gold.orphan_report(rejected).first()
    assert tuple(report) == (3, 2, 1)


def test_integrity(loaded):
    _, wh, _ = loaded
    g = loads.gold_tables(wh.spark, wh)
    checks = gold.key_integrity_check(g["dim_customers"], g["dim_products"], g["fact_sales"])
    assert {r.check: r.violations for r in checks.collect()} == {
        name: 0 for name in ("customer_key_unique", "product_key_unique", "sale_key_unique",
                             "customer_key_not_null", "product_key_not_null",
                             "sale_key_not_null", "fact_customer_exists",
                             "fact_product_exists")}


@pytest.mark.parametrize("name", sorted(sw.KPIS))
def test_kpis(loaded, name):
    _, wh, _ = loaded
    g = loads.gold_tables(wh.spark, wh)
    fact, products, customers = g["fact_sales"], g["dim_products"], g["dim_customers"]
    fn = getattr(kpi, name)
    args = {"fact": fact, "products": products, "customers": customers}
    params = fn.__code__.co_varnames[: fn.__code__.co_argcount]
    df = fn(*[args[p] for p in params if p in args])
    drop = ("share_pct", "sales_share_pct", "customers_share_pct", "product_short")
    got = rows(df, drop)
    expected = sw.KPIS[name]
    if name == "kpi_sales_by_marital_status":
        got, expected = sorted(got), sorted(expected)
    assert got == expected


def test_shares_and_short_names(loaded):
    _, wh, _ = loaded
    g = loads.gold_tables(wh.spark, wh)
    shares = kpi.kpi_sales_by_country(g["fact_sales"], g["dim_customers"]).collect()
    assert sum(r.share_pct for r in shares) == pytest.approx(100.0)
    assert shares[0].share_pct == pytest.approx(230 * 100 / 360)
    gender = kpi.kpi_sales_by_gender(g["fact_sales"], g["dim_customers"]).collect()
    assert [round(r.customers_share_pct, 6) for r in gender] == [33.333333] * 3


def test_top_customers_when_a_key_is_missing_from_the_dimension(loaded):
    _, wh, _ = loaded
    g = loads.gold_tables(wh.spark, wh)
    partial = g["dim_customers"].where("customer_key <> 1")
    got = [tuple(r) for r in kpi.kpi_top_customers(g["fact_sales"], partial).collect()]
    assert got == [("Bo Lind", "United States", 100, 1), (None, "n/a", 30, 2)]
