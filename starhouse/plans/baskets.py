"""Sets of products that are repeatedly bought in one order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import hot_keys, lookup_join


def frequent_product_sets(fact: DataFrame, products: DataFrame, min_orders: int = 5) -> DataFrame:
    """Every set of three or more products that at least ``min_orders`` orders hold.

    Sets grow by one product at a time. Two frequent sets of one basket that
    differ only in their last product make a longer one, and only those found
    often enough grow on: no set is more frequent than its parts. Orders with
    the same products are looked at once. The session needs a checkpoint folder.
    """
    baskets = (usual_lines(fact, min_orders)
               .groupBy("order_number").agg(F.sort_array(F.collect_list("product_key")).alias("_products"))
               .where(F.size("_products") >= 3)
               .groupBy("_products").agg(F.count(F.lit(1)).alias("_orders")).checkpoint()
               .withColumn("_basket", F.monotonically_increasing_id()))
    held = baskets.select("_basket", "_orders", F.array().cast("array<int>").alias("_start"),
                          F.explode("_products").alias("_last"))
    of_size: list[DataFrame] = []
    while True:
        held = _longer_sets(held, min_orders).checkpoint()
        of_size.append(held.groupBy(F.concat("_start", F.array("_last")).alias("product_keys")).agg(
            F.sum("_orders").alias("nb_orders")))
        if held.isEmpty():
            break
    sets = reduce(DataFrame.unionByName, of_size[1:] or of_size)
    names = products.select("product_key", "product_name")
    named = (sets.withColumn("product_key", F.explode("product_keys")).join(names, "product_key")
             .groupBy("product_keys", "nb_orders")
             .agg(F.sort_array(F.collect_list(F.struct("product_key", "product_name"))).alias("_named")))
    return named.select("product_keys", F.col("_named.product_name").alias("product_names"), "nb_orders")


def usual_lines(fact: DataFrame, min_orders: int) -> DataFrame:
    """Order number and product of every sale whose product is in enough orders, once each.

    Lines of a product that many orders hold are spread over several tasks.
    """
    lines = (fact.where("order_number is not null and product_key is not null")
             .select("order_number", "product_key").distinct())
    usual = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    return lookup_join(lines, usual.select("product_key"), "product_key", "product_key", how="inner",
                       hot=hot_keys(fact, ["product_key"])[0])


def _longer_sets(held: DataFrame, min_orders: int) -> DataFrame:
    """The frequent sets with one more product, once for each basket that holds them."""
    more = held.select("_basket", "_start", F.col("_last").alias("_next"))
    longer = held.join(more, ["_basket", "_start"]).where("_last < _next").select(
        "_basket", "_orders", F.concat("_start", F.array("_last")).alias("_start"), F.col("_next").alias("_last"))
    frequent = longer.groupBy("_start", "_last").agg(F.sum("_orders").alias("_n")).where(F.col("_n") >= min_orders)
    return longer.join(frequent, ["_start", "_last"], "left_semi")
