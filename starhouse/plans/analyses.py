"""Analyses of profit, delivery, baskets and customers over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.measures import exact_mean
from ..operators.lookup import lookup_join
from ..operators.percentiles import exact_percentiles
from ..operators.scores import share_scores


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))


def monthly_profit_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per order month and category, at current product costs.

    Lines are summed per month and product first, as all of them share one cost.
    A missing quantity costs nothing; the margin is NULL without revenue.
    """
    per_product = _dated(fact).groupBy("month", "product_key").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("_sales"),
        F.sum(F.coalesce("quantity", F.lit(0)).cast("long")).alias("_units"))
    joined = per_product.join(products.select("product_key", "category", "cost"), "product_key")
    sums = joined.groupBy("month", "category").agg(
        F.sum("_sales").alias("total_sales"),
        F.sum(F.col("_units") * F.coalesce("cost", F.lit(0))).alias("total_cost"))
    with_profit = sums.withColumn("profit", F.col("total_sales") - F.col("total_cost"))
    return with_profit.withColumn("margin_pct", exact_mean(100 * F.col("profit"), "total_sales"))


def late_deliveries_by_month(fact: DataFrame) -> DataFrame:
    """Per order month: lines, how many shipped after their due date, by how many days, and shipping time.

    Lines without both dates cannot be late; they are left out of the share.
    """
    late = F.when(F.col("shipping_date") > F.col("due_date"), F.date_diff("shipping_date", "due_date"))
    days = F.date_diff("shipping_date", "order_date")
    sums = _dated(fact).groupBy("month").agg(
        F.count(F.lit(1)).alias("nb_lines"),
        F.count(F.date_diff("shipping_date", "due_date")).alias("nb_checked"),
        F.count(late).alias("nb_late"),
        F.sum(late).alias("_days_late"), F.sum(days).alias("_days"), F.count(days).alias("_shipped"))
    return sums.select(
        "month", "nb_lines", "nb_checked", "nb_late",
        exact_mean(100 * F.col("nb_late"), "nb_checked").alias("late_share_pct"),
        exact_mean("_days_late", "nb_late").alias("avg_days_late"),
        exact_mean("_days", "_shipped").alias("avg_days_to_ship"),
    ).orderBy("month")


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products found in one order, with their orders and lift.

    Lift is how many times more often the pair occurs than it would if both
    products were bought independently. A product counts once in an order.
    """
    baskets = fact.where(F.col("order_number").isNotNull()).select("order_number", "product_key").distinct()
    a = baskets.withColumnRenamed("product_key", "product_key_a")
    b = baskets.withColumnRenamed("product_key", "product_key_b")
    pairs = (a.join(b, "order_number").where(F.col("product_key_a") < F.col("product_key_b"))
             .groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("nb_orders")))
    orders = baskets.agg(F.count_distinct("order_number")).scalar()
    sold = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders")).join(
        products.select("product_key", "product_name"), "product_key")
    for side in "ab":
        pairs = pairs.join(sold.select(
            F.col("product_key").alias(f"product_key_{side}"), F.col("product_name").alias(f"name_{side}"),
            F.col("orders").alias(f"orders_{side}")), f"product_key_{side}")
    lift = F.col("nb_orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_key_a", "product_key_b", "name_a", "name_b", "nb_orders",
                        "orders_a", "orders_b", lift.alias("lift"))


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Every buying customer, scored 1 to 5 on recency, frequency and revenue (5 is best).

    Customers with equal values have equal scores. One who bought only on
    unknown dates is the least recent.
    """
    buyers = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("nb_orders"),
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"))
    scored = share_scores(buyers.withColumn("_day", F.unix_date("last_order_date")), {
        "_day": "recency_score", "nb_orders": "frequency_score", "total_sales": "monetary_score"})
    return scored.drop("_day")


def exact_amount_percentiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and exact 50th, 90th and 99th percentile of the sales amount per category."""
    counts = fact.groupBy("product_key", "sales_amount").agg(F.count(F.lit(1)).alias("_lines"))
    by_category = counts.join(products.select("product_key", "category"), "product_key")
    return exact_percentiles(by_category, "category", "sales_amount", "_lines", [50, 90, 99]).withColumnRenamed(
        "rows", "nb_lines")


def usual_amounts(fact: DataFrame) -> DataFrame:
    """Median of each product's sales amounts without their sign, zeros left out: ``usual_amount``."""
    size = F.abs(F.col("sales_amount").cast("long"))
    counts = fact.withColumn("_size", size).where("_size > 0").groupBy("product_key", "_size").agg(
        F.count(F.lit(1)).alias("_lines"))
    return exact_percentiles(counts, "product_key", "_size", "_lines", [50]).select(
        "product_key", F.col("p50").alias("usual_amount"))


def suspect_sales_lines(fact: DataFrame, products: DataFrame, factor: int = 100) -> DataFrame:
    """Sales lines whose amount, without its sign, is over ``factor`` times the product's median.

    Amounts of 0 do not count for the median; a product with no other amounts has
    no suspect lines. Repeated lines are kept.
    """
    size = F.abs(F.col("sales_amount").cast("long"))
    known = products.select("product_key", "product_name").join(usual_amounts(fact), "product_key")
    found = lookup_join(fact, known, "product_key", "product_key", how="inner").where(
        size > factor * F.col("usual_amount"))
    return found.select("order_number", "product_key", "product_name", "customer_key", "order_date", "quantity",
                        "price", "sales_amount", "usual_amount")


def purchase_spells(fact: DataFrame, gap: int = 90) -> DataFrame:
    """Each customer's orders, split where more than ``gap`` days pass without one.

    Sales are summed per day first, so a customer has at most one row per
    calendar day to put in order.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    by_date = Window.partitionBy("customer_key").orderBy("order_date")
    days = dated.groupBy("customer_key", "order_date").agg(F.sum(F.col("sales_amount").cast("long")).alias("_sales"))
    pause = F.date_diff("order_date", F.lag("order_date").over(by_date))
    days = days.withColumn("_starts", F.when(pause <= gap, 0).otherwise(1)).withColumn(
        "spell", F.sum("_starts").over(by_date).cast("int"))
    orders = (dated.select("customer_key", "order_date", "order_number").distinct()
              .join(days.select("customer_key", "order_date", "spell"), ["customer_key", "order_date"])
              .groupBy("customer_key", "spell").agg(F.count_distinct("order_number").alias("nb_orders")))
    spells = days.groupBy("customer_key", "spell").agg(
        F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"),
        F.sum("_sales").alias("total_sales"))
    earlier_end = F.lag("end_date").over(Window.partitionBy("customer_key").orderBy("spell"))
    return spells.join(orders, ["customer_key", "spell"]).select(
        "customer_key", "spell", "start_date", "end_date", "nb_orders", "total_sales",
        F.date_diff("start_date", earlier_end).alias("pause_days"))


def customer_survival(fact: DataFrame, gap: int = 180) -> DataFrame:
    """Share of buyers still buying after each number of 30-day periods (Kaplan-Meier estimate).

    A customer has left if their last order lies more than ``gap`` days before
    the latest one of all; the others only count for as long as they were seen.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    buyers = dated.groupBy("customer_key").agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    latest = buyers.select(F.max("_last")).scalar()
    has_left = F.date_diff(latest, "_last") > gap
    tenures = buyers.groupBy(F.floor(F.date_diff("_last", "_first") / 30).cast("int").alias("tenure")).agg(
        F.count_if(has_left).alias("nb_left"), F.count_if(~has_left).alias("nb_active"))
    # One row per 30 days of the calendar, so one task can hold them.
    longer = Window.orderBy(F.desc("tenure"))
    at_risk = tenures.withColumn("nb_at_risk", F.sum(F.col("nb_left") + F.col("nb_active")).over(longer))
    stays = F.product(1 - F.col("nb_left") / F.col("nb_at_risk")).over(Window.orderBy("tenure"))
    return at_risk.select("tenure", "nb_at_risk", "nb_left", "nb_active", stays.alias("survival"))


def daily_order_backlog(fact: DataFrame) -> DataFrame:
    """Per calendar day, the sales lines ordered by then and shipped later, with those past their due date.

    Every line adds itself on the day it opens, and on the day it becomes
    overdue, and takes itself away when it ships; running sums over days do the rest.
    """
    sums = ["lines", "units", "amount", "overdue"]
    late_from = F.greatest("order_date", F.date_add("due_date", 1))
    is_late = F.col("due_date").isNotNull() & (late_from < F.col("shipping_date"))
    units, amount = F.coalesce("quantity", F.lit(0)).cast("long"), F.col("sales_amount").cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def change(day, *values):
        return F.struct(day.alias("day"), *(v.alias(c) for c, v in zip(sums, values, strict=True)))

    changes = fact.where("shipping_date > order_date").select(F.inline(F.array(
        change(F.col("order_date"), one, units, amount, none),
        change(F.when(is_late, late_from).otherwise(F.col("order_date")), none, none, none,
               F.when(is_late, one).otherwise(none)),
        change(F.col("shipping_date"), -one, -units, -amount, F.when(is_late, -one).otherwise(none)))))
    per_day = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in sums))
    calendar = per_day.agg(F.min("day").alias("_from"), F.max("day").alias("_to")).where("_from is not null").select(
        F.explode(F.sequence("_from", "_to")).alias("day"))
    up_to = Window.orderBy("day")  # one row per calendar day
    names = ["open_lines", "open_units", "open_amount", "overdue_lines"]
    return calendar.join(per_day, "day", "left").select(
        "day", *(F.coalesce(F.sum(c).over(up_to), F.lit(0)).alias(n) for c, n in zip(sums, names, strict=True)))
