"""Queries with no SQL statement, against brute-force versions at sf0.01."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import frames
from starhouse.plans import kpi, loads
from starhouse.plans import queries as q
from starhouse.plans import warehouse_sql as sql
from starhouse.sources.schemas import BRONZE

ARROW_TO_SPARK = {"int64": "bigint", "int32": "int", "date32[day]": "date", "string": "string",
                  "large_string": "string"}


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_bronze_schema_check_against_file_footers(spark, raw_dir):
    got = {(r.table_name, r.column_name): r for r in q.bronze_schema_check(spark, raw_dir)
           .collect()}
    assert len(got) == 31
    for table, schema in BRONZE.items():
        meta = pq.ParquetFile(os.path.join(raw_dir, f"{table}.parquet"))
        stored = {f.name: ARROW_TO_SPARK.get(str(f.type)) for f in meta.schema_arrow}
        for field in schema.fields:
            row = got[(table, field.name)]
            declared = field.dataType.simpleString()
            assert row.declared_type == declared
            assert row.present == (field.name in stored)
            assert row.type_ok == (stored.get(field.name) == declared)
            assert row.rows == meta.metadata.num_rows


def test_full_load_counts_against_sql(spark, raw_dir):
    con = frames.duck(raw_dir)

    def count(statement):
        return con.sql(f"SELECT count(*) FROM ({statement})").fetchall()[0][0]

    got = {(r.layer, r.table_name): r.rows for r in q.full_load(spark, raw_dir).collect()}
    assert got == {
        ("silver", "crm_cust_info"): count(sql.SILVER_CUSTOMERS_SQL),
        ("silver", "crm_prd_info"): count(sql.SILVER_PRODUCTS_SQL),
        ("silver", "crm_sales_details"): count(sql.SILVER_SALES_SQL),
        ("silver", "erp_cust_az12"): count(sql.SILVER_DEMOGRAPHICS_SQL),
        ("silver", "erp_loc_a101"): count(sql.SILVER_LOCATIONS_SQL),
        ("silver", "erp_px_cat_g1v2"): count(sql.SILVER_CATEGORIES_SQL),
        ("gold", "dim_customers"): count(sql.DIM_CUSTOMERS_SQL),
        ("gold", "dim_products"): count(sql.DIM_PRODUCTS_SQL),
        ("gold", "fact_sales"): count(sql.FACT_SALES_SQL),
    }
    silver = {r.name: r.rows for r in q.silver_load(spark, raw_dir).collect()}
    assert list(silver) == ["crm_customers", "crm_products", "crm_sales", "erp_customers",
                            "erp_locations", "erp_categories"]
    assert silver["crm_sales"] == got[("silver", "crm_sales_details")]
    golds = {r.name: r.rows for r in q.gold_reload(spark, raw_dir).collect()}
    assert golds == {t: got[("gold", t)] for t in ("dim_customers", "dim_products",
                                                   "fact_sales")}


def test_stored_reports_equal_the_kpis(spark, raw_dir):
    wh = q.built_warehouse(spark, raw_dir)
    out = q.new_warehouse(spark, "reports-test")
    statuses = loads.kpi_reports(spark, wh, out)
    assert all(status == "ok" for _, status in statuses)
    g = loads.gold_tables(spark, wh)
    reports, _ = loads.report_tables(g["fact_sales"], g["dim_products"], g["dim_customers"])
    for report, tables in reports.items():
        for table, build in tables.items():
            stored = out.read(f"reports/{report}", table)
            a = frames.rows_of_spark(stored)[1]
            b = frames.rows_of_spark(build())[1]
            assert frames.same_rows(a, b), (report, table)


def test_display_labels_match_python_formatting(spark, raw_dir):
    labels = {(r.report, r.item, r.measure): r.label
              for r in q.kpi_display_labels(spark, raw_dir).collect()}
    fact, products, customers = q._gold(spark, raw_dir)
    for r in kpi.kpi_sales_by_category(fact, products).collect():
        assert labels[("kpi_sales_by_category", r.category, "total_sales")] == \
            f"{r.total_sales:,.0f} €"
    for r in kpi.kpi_sales_by_product_line(fact, products).collect():
        key = ("kpi_sales_by_product_line", r.product_line)
        assert labels[key + ("total_sales",)] == f"{r.total_sales / 1e6:.1f}M€"
        assert labels[key + ("avg_price",)] == f"{r.avg_price:.0f}€"
    for r in kpi.kpi_sales_by_gender(fact, customers).collect():
        assert labels[("kpi_sales_by_gender", r.gender, "sales_share_pct")] == \
            f"{r.sales_share_pct:.1f}%"
    totals = kpi.kpi_summary_totals(fact).first()
    assert labels[("kpi_dashboard_summary", "total_revenue", "total_revenue")] == \
        f"{totals.total_revenue / 1e6:.2f}M €"
    assert labels[("kpi_dashboard_summary", "total_orders", "total_orders")] == \
        f"{totals.total_orders:,.0f}"
    for r in kpi.kpi_sales_over_time(fact).collect():
        assert labels[("kpi_sales_over_time", str(r.month), "month")] == r.month.strftime("%Y-%m")


def test_approximate_counts_within_five_percent(spark, raw_dir):
    exact = q.kpi_summary_totals(spark, raw_dir).first()
    approx = q.approx_summary_totals(spark, raw_dir).first()
    assert approx.total_revenue == exact.total_revenue
    assert approx.total_units == exact.total_units
    assert approx.avg_order_value == pytest.approx(exact.avg_order_value)
    for c in ("total_orders", "total_customers"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    exact_months = {r.month: r for r in q.kpi_sales_over_time(spark, raw_dir).collect()}
    approx_months = {r.month: r for r in q.approx_sales_over_time(spark, raw_dir).collect()}
    assert set(exact_months) == set(approx_months)
    for month, r in approx_months.items():
        assert r.total_sales == exact_months[month].total_sales
        assert abs(r.nb_orders - exact_months[month].nb_orders) <= 0.05 * exact_months[
            month].nb_orders


def test_single_table_reload_and_rerun(spark, raw_dir):
    assert [tuple(r) for r in q.single_table_reload(spark, raw_dir).collect()] == [
        ("crm_sales_details", 56000)]
    with pytest.raises(ValueError, match="valid names"):
        q.single_table_reload(spark, raw_dir, "sales")


@pytest.mark.parametrize("block_rows", [777, 1 << 20])
def test_late_lines_in_small_blocks_match_sql(spark, raw_dir, block_rows):
    from starhouse.plans import quality

    got = frames.rows_of_spark(quality.late_sales_lines(spark, raw_dir, block_rows))[1]
    want = frames.rows_of_duck(frames.duck(raw_dir), sql.LATE_SALES_LINES_SQL)[1]
    assert got and frames.same_rows(got, want), frames.diff(got, want)


def test_salted_star_view_equals_plain(spark, raw_dir):
    from starhouse.plans import gold

    fact, products, customers = q._gold(spark, raw_dir)
    salted = gold.star_view(fact, products, customers, detect_hot_keys=True)
    plain = gold.star_view(fact, products, customers, detect_hot_keys=False)
    assert salted.count() == fact.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
