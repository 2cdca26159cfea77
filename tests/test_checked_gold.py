"""Gold is put into use only when its keys are sound."""

from __future__ import annotations

import small_warehouse as small
from pyspark.sql import functions as F
from starhouse.plans import loads
from starhouse.sources.warehouse import Warehouse


def test_publishes_sound_gold_and_keeps_it_when_keys_break(spark, tmp_path):
    raw = small.write_raw(spark, str(tmp_path / "raw"))
    wh, staged = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "staged"))
    loads.silver_load(spark, raw, wh, as_of=small.AS_OF)
    got = [tuple(r) for r in loads.checked_gold_load(spark, wh, staged).collect()]
    assert got == [("dim_customers", 5, 4, 0, True), ("dim_products", 4, 3, 0, True),
                   ("fact_sales", 5, None, 0, True)]
    assert wh.read("gold", "fact_sales").count() == 5

    # Made-up damage: an absent product, a NULL customer, two rows with one key.
    fact = staged.read("gold", "fact_sales")
    order, worst = F.col("order_number"), Warehouse(spark, str(tmp_path / "broken"))
    broken = fact.withColumn("product_key", F.when(order == "SO2", 99).otherwise(F.col("product_key"))).withColumn(
        "customer_key", F.when(order.isin("SO2", "SO3"), None).otherwise(F.col("customer_key"))).withColumn(
        "sale_key", F.when(order == "SO1", 1).otherwise(F.col("sale_key") + 10))
    customers = staged.read("gold", "dim_customers")
    worst.write(broken, "gold", "fact_sales")
    worst.write(customers.unionByName(customers.where("customer_key = 5")), "gold", "dim_customers")
    worst.write(staged.read("gold", "dim_products"), "gold", "dim_products")
    got = [tuple(r) for r in loads.publish_gold(spark, worst, wh).collect()]
    assert got == [("dim_customers", 6, 4, 2, False), ("dim_products", 4, 3, 0, False),
                   ("fact_sales", 5, None, 4, False)]
    assert wh.read("gold", "dim_customers").count() == 5
