"""A second delivery leaves the warehouse as one full load of both would, with keys kept."""

from __future__ import annotations

import datetime as dt

import small_warehouse as small
from pyspark.sql import functions as F
from starhouse.plans import increments, loads
from starhouse.sources.raw import RawFolder
from starhouse.sources.warehouse import Warehouse

AS_OF = dt.date(2026, 1, 1)
TABLES = [("silver", "crm_cust_info"), ("silver", "crm_sales_details"), ("gold", "dim_customers"),
          ("gold", "dim_products"), ("gold", "rejected_sales")]


class Part:
    """The customers and sales lines that a condition picks; other tables whole."""

    def __init__(self, folder: str, customers: str, sales: str):
        self.folder, self.conditions = RawFolder(folder), {"crm_cust_info": customers, "crm_sales_details": sales}

    def read(self, spark, table):
        return self.folder.read(spark, table).where(self.conditions.get(table, "true"))


def contents(wh: Warehouse, layer: str, table: str) -> list[tuple]:
    """Sorted rows without keys and load times."""
    df = wh.read(layer, table).drop("dwh_create_date", "customer_key", "product_key", "sale_key")
    return sorted(map(tuple, df.collect()), key=repr)


def sold(wh: Warehouse) -> list[tuple]:
    """Fact lines with what their customer and product keys stand for."""
    rows = (wh.read("gold", "fact_sales").drop("dwh_create_date", "sale_key")
            .join(wh.read("gold", "dim_customers").drop("dwh_create_date", "create_date"), "customer_key")
            .join(wh.read("gold", "dim_products").drop("dwh_create_date"), "product_key")
            .drop("customer_key", "product_key"))
    return sorted(map(tuple, rows.collect()), key=repr)


def check(spark, tmp_path, folder: str, customers: str, sales: str) -> tuple[Warehouse, dict]:
    once, twice = Warehouse(spark, str(tmp_path / "once")), Warehouse(spark, str(tmp_path / "twice"))
    loads.full_load(spark, folder, once, as_of=AS_OF)
    first = Part(folder, customers, sales)
    rest = Part(folder, f"not coalesce({customers}, false)", f"not coalesce({sales}, false)")
    loads.full_load(spark, first, twice, as_of=AS_OF)
    columns = ["sale_key", "order_number", "customer_key", "product_key"]
    before = {tuple(r) for r in twice.read("gold", "fact_sales").select(*columns).collect()}
    appended = increments.add_delivery(spark, rest, twice, "second")
    fact = twice.read("gold", "fact_sales")
    assert before <= {tuple(r) for r in fact.select(*columns).collect()}
    assert fact.count() == fact.select("sale_key").distinct().count() == len(before) + appended["fact_sales"]
    for layer, table in TABLES:
        assert contents(twice, layer, table) == contents(once, layer, table), table
    assert sold(twice) == sold(once)
    return twice, appended


def test_two_deliveries_equal_one(spark, tmp_path, data_dir):
    wh, appended = check(spark, tmp_path, f"{data_dir}/sf0.001", "cst_create_date < date'2024-01-01'",
                         "sls_order_dt between 20180101 and 20231231 and try_to_date(string(sls_order_dt), 'yyyyMMdd') is not null")
    per_customer = (wh.read("gold", "fact_sales").join(wh.read("gold", "dim_customers"), "customer_key")
                    .groupBy("customer_id").agg(F.count_distinct("customer_key").alias("keys")))
    assert appended["fact_sales"] > 0
    assert per_customer.where("keys > 1").count() == 0


def test_a_customer_arrives_after_their_sales_and_a_delivery_is_repeated(spark, tmp_path):
    folder = small.write_raw(spark, str(tmp_path / "raw"))
    wh, appended = check(spark, tmp_path, folder, "cst_id = 1", "true")
    assert appended["crm_sales_details"] == 0 < appended["fact_sales"]  # lines that waited for their customer
    stored = sold(wh)
    none = Part(folder, "false", "false")
    assert increments.add_delivery(spark, none, wh, "second") == {"crm_sales_details": 0, "fact_sales": 0}
    assert increments.add_delivery(spark, none, wh, "empty") == {"crm_sales_details": 0, "fact_sales": 0}
    assert sold(wh) == stored
