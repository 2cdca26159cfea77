"""Gold follows its inputs, streams read folder extracts, and key rules report faults."""

from __future__ import annotations

import datetime as dt

import small_warehouse as sw
from starhouse.operators.lookup import hot_keys
from starhouse.plans import gold, kpi, loads
from starhouse.plans import queries as q
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import sales_stream as stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_gold_is_rebuilt_when_a_raw_table_changes(spark, tmp_path):
    raw = sw.write_raw(spark, str(tmp_path / "raw"))
    assert q.kpi_summary_totals(spark, raw).first()[0] == 360
    assert q.built_warehouse(spark, raw).root == q.built_warehouse(spark, raw).root
    fewer = sw.RAW | {"crm_sales_details": sw.RAW["crm_sales_details"][:1]}
    sw.write_raw(spark, raw, fewer)
    assert q.kpi_summary_totals(spark, raw).first()[0] == 200


def test_streams_read_a_folder_of_several_files(spark, tmp_path):
    raw = sw.write_raw(spark, str(tmp_path / "raw"))
    sales = spark.read.parquet(f"{raw}/crm_sales_details.parquet").collect()
    spark.createDataFrame(sales, sw.BRONZE["crm_sales_details"]).repartition(3).write.mode(
        "overwrite").parquet(f"{raw}/crm_sales_details.parquet")
    opened = q.customer_key_map(spark, raw)
    assert rows(stream.stream_silver_sales(spark, raw)) == rows(
        q.silver_sales(spark, raw).drop("dwh_create_date"))
    assert rows(stream.stream_fact_sales(spark, raw)) == sorted(sw.FACT, key=repr)
    assert rows(stream.stream_monthly_revenue(spark, raw)) == rows(q.kpi_monthly_revenue(spark, raw))
    assert opened.count() == 4


def test_key_check_counts_every_fault(spark):
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_key int")
    products = spark.createDataFrame([(1,), (2,)], "product_key int")
    fact = spark.createDataFrame([(7, 1, 1), (7, 9, 2), (7, 2, 3), (None, None, 1)],
                                 "sale_key long, customer_key int, product_key int")
    got = dict(map(tuple, gold.key_integrity_check(customers, products, fact).collect()))
    assert got == {
        "customer_key_unique": 2, "customer_key_not_null": 1,
        "product_key_unique": 0, "product_key_not_null": 0,
        "sale_key_unique": 3, "sale_key_not_null": 1,
        "fact_customer_exists": 2, "fact_product_exists": 1,
    }


def test_load_stamps_key_maps_and_reports_their_sizes(spark, tmp_path):
    raw = sw.write_raw(spark, str(tmp_path / "raw"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stamp = dt.datetime(2025, 1, 1, 12)
    result = loads.full_load(spark, raw, wh, as_of=sw.AS_OF, load_ts=stamp)
    assert result.key_maps == {"customer_key_map": 4, "product_key_map": 3}
    assert result.violations == {}
    for table in result.key_maps:
        assert {r[0] for r in wh.read("gold", table).select("dwh_create_date").collect()} == {stamp}


def test_as_of_decides_which_birth_dates_are_kept(spark, tmp_path):
    raw = sw.write_raw(spark, str(tmp_path / "raw"))
    late = q.null_future_birthdate(spark, raw, as_of=dt.date(3000, 1, 1))
    assert late.where("birthdate is null").count() == 0
    assert q.silver_demographics(spark, raw, as_of=dt.date(1985, 1, 1)).where(
        "bdate is null").count() == 2


def test_missing_category_and_country_get_a_label(spark):
    fact = spark.createDataFrame([(1, 1, 10, 1, 10)], "product_key int, customer_key int, "
                                 "sales_amount int, quantity int, price int")
    products = spark.createDataFrame([(1, None)], "product_key int, category string")
    customers = spark.createDataFrame([(1, None)], "customer_key int, country string")
    assert kpi.kpi_sales_by_category(fact, products).first()[0] == "Non catégorisé"
    assert kpi.kpi_sales_by_country(fact, customers).first()[0] == "Inconnu"


def test_hot_key_gets_salts_in_proportion_to_its_share(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) as a", "cast(null as string) as b")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    a, b = hot_keys(df, ["a", "b"], sample_fraction=0.9)
    assert list(a) == [-1] and a[-1] in (partitions // 3, partitions // 3 + 1)
    assert b == {None: partitions}
