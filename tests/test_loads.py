"""Load pipelines: reruns, partial reloads, failing reports, empty and drifted inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import small_warehouse as sw
from starhouse.plans import loads
from starhouse.sources.raw import SchemaMismatch, bronze_schema_check
from starhouse.sources.warehouse import Warehouse

LOAD_TS = dt.datetime(2025, 1, 1, 12, 0, 0)
TABLES = [("silver", t) for t in sw.RAW] + [
    ("gold", t) for t in ("dim_customers", "dim_products", "fact_sales", "rejected_sales")]


def snapshot(wh):
    out = {}
    for layer, table in TABLES:
        df = wh.read(layer, table).drop("sale_key")
        out[(layer, table)] = sorted(map(tuple, df.collect()), key=repr)
    return out


@pytest.fixture()
def raw(spark, tmp_path):
    return sw.write_raw(spark, str(tmp_path / "raw"))


def test_rerun_gives_the_same_rows(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    first = snapshot(wh)
    again = loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    assert snapshot(wh) == first
    assert [r[2] for r in again.rows] == [4, 5, 8, 3, 4, 2, 5, 4, 5]


def test_rerun_after_a_stopped_run(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    clean = Warehouse(spark, str(tmp_path / "clean"))
    loads.full_load(spark, raw, clean, as_of=sw.AS_OF, load_ts=LOAD_TS)
    # The stopped run left one silver table, a doubled dimension and a stray part file.
    loads.single_table_reload(spark, raw, wh, "crm_cust_info", as_of=sw.AS_OF,
                                 load_ts=LOAD_TS)
    dims = clean.read("gold", "dim_customers")
    wh.write(dims.unionByName(dims), "gold", "dim_customers")
    stray = os.path.join(wh.path("gold", "fact_sales"), "_temporary", "0")
    os.makedirs(stray)
    with open(os.path.join(stray, "part-0.parquet"), "wb") as fh:
        fh.write(b"partial")
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    assert snapshot(wh) == snapshot(clean)


def test_gold_reload_leaves_silver_untouched(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.silver_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    before = {t: sorted(map(tuple, wh.read("silver", t).collect()), key=repr) for t in sw.RAW}
    first = loads.gold_reload(spark, wh, load_ts=LOAD_TS)
    second = loads.gold_reload(spark, wh, load_ts=LOAD_TS)
    after = {t: sorted(map(tuple, wh.read("silver", t).collect()), key=repr) for t in sw.RAW}
    assert before == after
    assert first.rows == second.rows == [("dim_customers", 5), ("dim_products", 4),
                                         ("fact_sales", 5)]
    assert first.elapsed_seconds > 0


def test_single_table_reload(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    before = snapshot(wh)
    later = dt.datetime(2025, 2, 1)
    result = loads.single_table_reload(spark, raw, wh, "erp_loc_a101", load_ts=later)
    assert result.rows == [("erp_loc_a101", 4)]
    after = snapshot(wh)
    changed = [k for k in before if before[k] != after[k]]
    assert changed == [("silver", "erp_loc_a101")]


def test_single_table_reload_rejects_unknown_names(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError, match="crm_cust_info.*erp_px_cat_g1v2"):
        loads.single_table_reload(spark, raw, wh, "CRM_CUST_INFO")
    assert not os.path.exists(str(tmp_path / "wh"))


def test_kpi_reports_continue_after_a_failure(spark, raw, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    statuses = loads.kpi_reports(spark, wh, str(tmp_path / "out"))
    assert statuses == [(n, "ok") for n in loads.REPORT_NAMES]
    stored = Warehouse(spark, str(tmp_path / "out")).read(
        "reports/kpi_dashboard_summary", "kpi_top5_countries")
    assert stored.count() == 3

    def broken(*_args, **_kwargs):
        raise RuntimeError("report failed on purpose")

    monkeypatch.setattr(loads.kpi, "kpi_top_products", broken)
    statuses = dict(loads.kpi_reports(spark, wh, str(tmp_path / "out2")))
    assert statuses.pop("kpi_top_products") == "failed"
    assert set(statuses.values()) == {"ok"}


def test_empty_inputs(spark, tmp_path):
    raw = sw.write_raw(spark, str(tmp_path / "raw"), {t: [] for t in sw.RAW})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    result = loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    assert [r[2] for r in result.rows] == [0] * 9
    assert result.orphans == {"skipped": 0, "missing_customers": 0, "missing_products": 0}
    g = loads.gold_tables(spark, wh)
    totals = loads.kpi.kpi_summary_totals(g["fact_sales"]).first()
    assert tuple(totals) == (None, 0, 0, None, None)
    assert loads.kpi.kpi_top_category(g["fact_sales"], g["dim_products"]).count() == 0


def test_drifted_raw_table_fails_the_load(spark, raw, tmp_path):
    path = os.path.join(raw, "crm_prd_info.parquet")
    df = spark.read.parquet(path).withColumn("prd_cost", F.col("prd_cost").cast("string"))
    df.write.mode("overwrite").parquet(str(tmp_path / "drift"))
    spark.read.parquet(str(tmp_path / "drift")).write.mode("overwrite").parquet(path)
    report = {(r.table_name, r.column_name): (r.present, r.type_ok)
              for r in bronze_schema_check(spark, raw).collect()}
    assert len(report) == 31
    assert report[("crm_prd_info", "prd_cost")] == (True, False)
    with pytest.raises(SchemaMismatch, match="prd_cost int"):
        loads.full_load(spark, raw, Warehouse(spark, str(tmp_path / "wh")))


def test_gold_sql(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    got = loads.run_gold_sql(spark, wh, "SELECT count(*) AS n FROM fact_sales").first().n
    assert got == 5


def test_salted_fact_build_equals_plain(spark, data_dir, tmp_path):
    raw = os.path.join(data_dir, "sf0.001")
    salted = Warehouse(spark, str(tmp_path / "salted"))
    plain = Warehouse(spark, str(tmp_path / "plain"))
    loads.full_load(spark, raw, salted, as_of=sw.AS_OF, load_ts=LOAD_TS,
                       detect_hot_keys=True)
    loads.full_load(spark, raw, plain, as_of=sw.AS_OF, load_ts=LOAD_TS,
                       detect_hot_keys=False)
    assert snapshot(salted) == snapshot(plain)


def test_jdbc_reader_options():
    from starhouse.sources.jdbc import RangeSplit, jdbc_options

    # Made-up connection settings; nothing is connected.
    opts = jdbc_options("jdbc:postgresql://db.example/warehouse", "crm_sales_details", "bronze",
                        {"user": "etl"}, RangeSplit("sls_cust_id", 0, 1_000_000, 64))
    assert opts["dbtable"] == "bronze.crm_sales_details"
    assert opts["partitionColumn"] == "sls_cust_id" and opts["numPartitions"] == "64"
    assert opts["customSchema"].startswith("sls_ord_num STRING, sls_prd_key STRING, "
                                           "sls_cust_id BIGINT, sls_order_dt INT")
    assert opts["user"] == "etl"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "sales")


def test_load_from_a_raw_source_object(spark, raw, tmp_path):
    from starhouse.sources.raw import RawFolder

    wh = Warehouse(spark, str(tmp_path / "wh"))
    result = loads.full_load(spark, RawFolder(raw), wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    assert [r[2] for r in result.rows] == [4, 5, 8, 3, 4, 2, 5, 4, 5]


def test_database_warehouse_writer_options(spark, tmp_path):
    from starhouse.sources.jdbc import DatabaseWarehouse, jdbc_write_options

    # Made-up connection settings; nothing is connected.
    opts = jdbc_write_options("jdbc:postgresql://db.example/warehouse", "gold", "fact_sales",
                              {"user": "etl"}, num_partitions=16)
    assert opts["dbtable"] == "gold.fact_sales" and opts["truncate"] == "true"
    assert opts["numPartitions"] == "16" and opts["user"] == "etl"
    db = DatabaseWarehouse(spark, "jdbc:postgresql://db.example/warehouse",
                           str(tmp_path / "checkpoints"))
    assert db.schema_for("reports/kpi_top_products") == "reports_kpi_top_products"
    assert db.checkpoints()


def test_reports_as_csv(spark, raw, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=LOAD_TS)
    out = Warehouse(spark, str(tmp_path / "csv"), fmt="csv")
    assert dict(loads.kpi_reports(spark, wh, out))["kpi_sales_by_category"] == "ok"
    stored = out.read("reports/kpi_sales_by_category", "kpi_sales_by_category")
    assert sorted((r.category, r.total_sales) for r in stored.collect()) == [
        ("Accessories", 30), ("Bikes", 300), ("n/a", 30)]


def test_stored_tables_are_compressed_well(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.range(3).coalesce(1), "silver", "numbers")
    assert [f.name.endswith(".zstd.parquet") for f in (tmp_path / "silver" / "numbers").glob("*.parquet")] == [True]
    assert wh.read("silver", "numbers").count() == 3
