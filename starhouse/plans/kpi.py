"""Revenue KPIs over the star schema.

Every KPI that needs a dimension attribute first aggregates the fact by the
dimension key (partial aggregation on the map side, so a key with a third
of all lines is one row per task before the shuffle), then joins the much
smaller per-key result to the dimension and rolls it up to the attribute.
Sums and counts are additive, so the result equals joining every line.
Means are computed from exact integer sums and counts. Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a bounded per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..functions.dates import month_start
from ..functions.measures import exact_mean
from ..operators.ordering import asc, columns, desc

CATEGORY_UNLABELLED = "Non catégorisé"
COUNTRY_UNKNOWN = "Inconnu"
SUMMARY_NULL_LABEL = "N/A"


def _sum(c):
    return F.sum(F.col(c).cast("long"))


def per_product(fact: DataFrame) -> DataFrame:
    """Fact measures per product key."""
    return fact.groupBy("product_key").agg(
        _sum("sales_amount").alias("_sales"),
        _sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
        _sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
    )


def per_customer(fact: DataFrame) -> DataFrame:
    """Fact measures per customer key."""
    return fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("_sales"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _with_products(per_key: DataFrame, products: DataFrame, *attrs: str) -> DataFrame:
    return per_key.join(products.select("product_key", *attrs), "product_key")


def _with_customers(per_key: DataFrame, customers: DataFrame, *attrs: str) -> DataFrame:
    return per_key.join(customers.select("customer_key", *attrs), "customer_key")


def _share(c: str) -> F.Column:
    """Percentage of ``c`` over all rows of a small, already aggregated result."""
    return F.try_divide(F.col(c) * F.lit(100.0), F.sum(c).over(Window.partitionBy()))


def category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines per product category (exact text, NULL a group)."""
    return _with_products(per_product(fact), products, "category").groupBy("category").agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_lines").alias("nb_transactions"),
    )


def country_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer country (exact text, NULL a group)."""
    return _with_customers(per_customer(fact), customers, "country").groupBy("country").agg(
        F.sum("_sales").alias("total_sales")
    )


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull()).withColumn(
        "month", month_start("order_date"))


def kpi_sales_by_category(fact: DataFrame, products: DataFrame,
                          by_category: DataFrame | None = None) -> DataFrame:
    agg = by_category if by_category is not None else category_revenue(fact, products)
    return agg.select(
        F.coalesce("category", F.lit(CATEGORY_UNLABELLED)).alias("category"),
        "total_sales", "total_quantity", "nb_transactions",
    ).orderBy(*columns([desc("total_sales"), asc("category")]))


def _top(agg: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    return agg.orderBy(*columns([desc(measure), asc(key)])).limit(k)


def kpi_sales_by_country(fact: DataFrame, customers: DataFrame,
                         by_country: DataFrame | None = None, k: int = 8) -> DataFrame:
    agg = by_country if by_country is not None else country_revenue(fact, customers)
    top = _top(agg, "total_sales", "country", k)
    return top.select(
        F.coalesce("country", F.lit(COUNTRY_UNKNOWN)).alias("country"),
        "total_sales",
        _share("total_sales").alias("share_pct"),
    ).orderBy(*columns([desc("total_sales"), asc("country")]))


def monthly(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month over dated lines."""
    return _dated(fact).groupBy("month").agg(
        _sum("sales_amount").alias("total_sales"),
        F.count_distinct("order_number").alias("nb_orders"),
    )


def kpi_sales_over_time(fact: DataFrame, by_month: DataFrame | None = None) -> DataFrame:
    agg = by_month if by_month is not None else monthly(fact)
    return agg.select("month", "total_sales", "nb_orders").orderBy(asc("month").column())


def kpi_top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    by_name = _with_products(per_product(fact), products, "product_name").groupBy(
        "product_name").agg(F.sum("_sales").alias("total_sales"),
                            F.sum("_qty").alias("total_quantity"))
    top = _top(by_name, "total_sales", "product_name", k)
    return top.select(
        "product_name", "total_sales", "total_quantity",
        text.shorten("product_name").alias("product_short"),
    ).orderBy(*columns([desc("total_sales"), asc("product_name")]))


def _customer_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("total_spent"),
        F.count_distinct("order_number").alias("nb_orders"),
    )


def kpi_top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer keys with the most revenue, with name, country and orders.

    The fact is summed per customer before it meets the dimension.
    """
    joined = _with_customers(_customer_orders(fact), customers, "first_name", "last_name",
                             "country")
    top = _top(joined, "total_spent", "customer_key", k)
    return top.select(
        text.full_name("first_name", "last_name").alias("customer_name"),
        "country", "total_spent", "nb_orders", "customer_key",
    ).orderBy(*columns([desc("total_spent"), asc("customer_key")])).drop("customer_key")


def kpi_sales_by_gender(fact: DataFrame, customers: DataFrame) -> DataFrame:
    agg = _with_customers(per_customer(fact), customers, "gender").groupBy("gender").agg(
        F.sum("_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("nb_customers"),
    )
    return agg.select(
        "gender", "total_sales", "nb_customers",
        _share("total_sales").alias("sales_share_pct"),
        _share("nb_customers").alias("customers_share_pct"),
    ).orderBy(*columns([desc("total_sales"), asc("gender")]))


def kpi_sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    agg = _with_products(per_product(fact), products, "product_line").groupBy(
        "product_line").agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_price_sum").alias("_ps"),
        F.sum("_price_n").alias("_pn"),
    )
    return agg.select(
        "product_line", "total_sales", "total_quantity",
        exact_mean("_ps", "_pn").alias("avg_price"),
    ).orderBy(*columns([desc("total_sales"), asc("product_line")]))


def kpi_sales_by_marital_status(fact: DataFrame, customers: DataFrame) -> DataFrame:
    agg = _with_customers(per_customer(fact), customers, "marital_status").groupBy(
        "marital_status").agg(F.sum("_sales").alias("total_sales"),
                              F.sum("_lines").alias("nb_transactions"))
    return agg.select(
        "marital_status", "total_sales",
        exact_mean("total_sales", "nb_transactions").alias("avg_order_value"),
        "nb_transactions",
    )


def kpi_summary_totals(fact: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Headline totals over every fact row; distinct counts exact unless ``approximate``."""
    if approximate:
        orders = F.approx_count_distinct("order_number", rsd)
        buyers = F.approx_count_distinct("customer_key", rsd)
    else:
        orders = F.count_distinct("order_number")
        buyers = F.count_distinct("customer_key")
    agg = fact.agg(
        _sum("sales_amount").alias("total_revenue"),
        orders.cast("long").alias("total_orders"),
        buyers.cast("long").alias("total_customers"),
        F.count("sales_amount").alias("_n"),
        _sum("quantity").alias("total_units"),
    )
    return agg.select(
        "total_revenue", "total_orders", "total_customers",
        exact_mean("total_revenue", "_n").alias("avg_order_value"), "total_units",
    )


def kpi_top_category(fact: DataFrame, products: DataFrame,
                     by_category: DataFrame | None = None) -> DataFrame:
    agg = by_category if by_category is not None else category_revenue(fact, products)
    return _top(agg.select("category", F.col("total_sales").alias("sales")), "sales",
                "category", 1)


def kpi_top_country(fact: DataFrame, customers: DataFrame,
                    by_country: DataFrame | None = None) -> DataFrame:
    agg = by_country if by_country is not None else country_revenue(fact, customers)
    return _top(agg.select("country", F.col("total_sales").alias("sales")), "sales",
                "country", 1)


def kpi_top5_categories(fact: DataFrame, products: DataFrame,
                        by_category: DataFrame | None = None, k: int = 5) -> DataFrame:
    agg = by_category if by_category is not None else category_revenue(fact, products)
    top = _top(agg.select("category", F.col("total_sales").alias("sales")), "sales",
               "category", k)
    return top.select(F.coalesce("category", F.lit(SUMMARY_NULL_LABEL)).alias("category"),
                      "sales").orderBy(*columns([desc("sales"), asc("category")]))


def kpi_top5_countries(fact: DataFrame, customers: DataFrame,
                       by_country: DataFrame | None = None, k: int = 5) -> DataFrame:
    agg = by_country if by_country is not None else country_revenue(fact, customers)
    top = _top(agg.select("country", F.col("total_sales").alias("sales")), "sales",
               "country", k)
    return top.select(
        F.coalesce("country", F.lit(SUMMARY_NULL_LABEL)).alias("country"), "sales",
        _share("sales").alias("share_pct"),
    ).orderBy(*columns([desc("sales"), asc("country")]))


def kpi_monthly_revenue(fact: DataFrame, by_month: DataFrame | None = None) -> DataFrame:
    if by_month is not None:
        return by_month.select("month", F.col("total_sales").alias("sales")).orderBy("month")
    return _dated(fact).groupBy("month").agg(_sum("sales_amount").alias("sales")).orderBy(
        asc("month").column())


def approx_sales_over_time(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _dated(fact).groupBy("month").agg(
        _sum("sales_amount").alias("total_sales"),
        F.approx_count_distinct("order_number", rsd).cast("long").alias("nb_orders"),
    ).orderBy(asc("month").column())


def approx_summary_totals(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    return kpi_summary_totals(fact, approximate=True, rsd=rsd)


# ---- analyses beyond the dashboards -------------------------------------------------


def customer_revenue(fact: DataFrame) -> DataFrame:
    """Every buying customer key: revenue, orders, lines, first and last order date."""
    return fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("total_sales"),
        F.count_distinct("order_number").alias("nb_orders"),
        F.count(F.lit(1)).alias("nb_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product key with its number, name and category."""
    return _with_products(per_product(fact), products, "product_number", "product_name",
                          "category").select(
        "product_key", "product_number", "product_name", "category",
        F.col("_sales").alias("total_sales"), F.col("_qty").alias("total_quantity"),
        F.col("_lines").alias("nb_lines"),
    )


def monthly_revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (month, country) over dated lines.

    Lines are first reduced to one row per (month, customer, order), so the
    join to the dimension sees orders, not lines.
    """
    per_order = _dated(fact).groupBy("month", "customer_key", "order_number").agg(
        _sum("sales_amount").alias("_sales"))
    joined = _with_customers(per_order, customers, "country")
    return joined.groupBy("month", "country").agg(
        F.sum("_sales").alias("total_sales"),
        F.count_distinct("order_number").alias("nb_orders"),
    )


def monthly_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = _dated(fact).groupBy("month", "product_key").agg(
        _sum("sales_amount").alias("_sales"), _sum("quantity").alias("_qty"))
    joined = _with_products(per_key, products, "category")
    return joined.groupBy("month", "category").agg(
        F.sum("_sales").alias("total_sales"), F.sum("_qty").alias("total_quantity"))


def _ranked(df: DataFrame, group: str, measure: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows per ``group``; ``row_number() <= k`` gets a partial group limit."""
    w = Window.partitionBy(group).orderBy(*columns([desc(measure), asc(key)]))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    joined = _with_products(per_product(fact), products, "category", "product_name")
    ranked = _ranked(joined.withColumnRenamed("_sales", "total_sales"), "category",
                     "total_sales", "product_key", k)
    return ranked.select("category", F.col("rank").cast("int"), "product_key", "product_name",
                         "total_sales")


def top_customers_per_country(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    joined = _with_customers(_customer_orders(fact), customers, "country", "first_name",
                             "last_name")
    ranked = _ranked(joined, "country", "total_spent", "customer_key", k)
    return ranked.select(
        "country", F.col("rank").cast("int"), "customer_key",
        text.full_name("first_name", "last_name").alias("customer_name"),
        "total_spent", "nb_orders",
    )


def sales_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _with_customers(per_customer(fact), customers, "gender", "marital_status")
    agg = joined.groupBy("gender", "marital_status").agg(
        F.sum("_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("nb_customers"),
        F.sum("_lines").alias("nb_transactions"),
    )
    return agg.withColumn("avg_line_amount", exact_mean("total_sales", "nb_transactions"))


def category_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    joined = _with_products(per_product(fact), products, "category", "product_line")
    return joined.groupBy("category", "product_line").agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_lines").alias("nb_transactions"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines rolled up to orders."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("nb_lines"),
        _sum("sales_amount").alias("total_amount"),
        _sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("order_date"),
        F.count_distinct("customer_key").alias("nb_customers"),
    )


def kpi_display_labels(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Text labels printed beside the report figures: (report, item, measure, label).

    Currency as ``1,234 €``, millions as ``1.2M€`` or ``1.23M €``, whole
    euros as ``12€``, counts as ``1,234``, shares as ``12.3%`` and months as
    ``2024-01``. Built from the same aggregates as the reports.
    """
    from functools import reduce

    from ..functions import labels as L

    def rows(df, report, item, measure, label):
        return df.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
                         F.lit(measure).alias("measure"), label.alias("label"))

    by_category = category_revenue(fact, products)
    by_country = country_revenue(fact, customers)
    by_month = monthly(fact)
    parts = [
        rows(kpi_sales_by_category(fact, products, by_category), "kpi_sales_by_category",
             "category", "total_sales", L.euros("total_sales")),
        rows(kpi_top_products(fact, products), "kpi_top_products", "product_short",
             "total_sales", L.euros("total_sales")),
        rows(kpi_sales_by_product_line(fact, products), "kpi_sales_by_product_line",
             "product_line", "total_sales", L.millions("total_sales")),
        rows(kpi_sales_by_product_line(fact, products), "kpi_sales_by_product_line",
             "product_line", "avg_price", L.euros_short("avg_price")),
        rows(kpi_sales_by_country(fact, customers, by_country), "kpi_sales_by_country",
             "country", "share_pct", L.percent("share_pct")),
        rows(kpi_sales_by_gender(fact, customers), "kpi_sales_by_gender", "gender",
             "sales_share_pct", L.percent("sales_share_pct")),
        rows(kpi_sales_by_gender(fact, customers), "kpi_sales_by_gender", "gender",
             "customers_share_pct", L.percent("customers_share_pct")),
        rows(kpi_top5_countries(fact, customers, by_country), "kpi_dashboard_summary",
             "country", "share_pct", L.percent("share_pct")),
        rows(kpi_sales_over_time(fact, by_month), "kpi_sales_over_time", "month", "month",
             L.year_month("month")),
    ]
    totals = kpi_summary_totals(fact)
    parts += [
        rows(totals.withColumn("item", F.lit("total_revenue")), "kpi_dashboard_summary",
             "item", "total_revenue", L.millions("total_revenue", 2, spaced=True)),
        rows(totals.withColumn("item", F.lit("total_orders")), "kpi_dashboard_summary",
             "item", "total_orders", L.count_label("total_orders")),
        rows(totals.withColumn("item", F.lit("total_customers")), "kpi_dashboard_summary",
             "item", "total_customers", L.count_label("total_customers")),
    ]
    return reduce(DataFrame.unionByName, parts)


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Buyers grouped by the month of their first dated order, followed month by month.

    One row per (cohort_month, order_month): customers, the distinct buyers
    of the cohort who ordered that month; total_sales; months_since, whole
    months from the cohort month. Lines are first reduced to one row per
    (customer, month); the first month per customer is a window over that
    customer's months only, so a dominant customer adds rows per month, not
    per line.
    """
    per_month = _dated(fact).groupBy("customer_key", "month").agg(
        _sum("sales_amount").alias("_sales"))
    first = per_month.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    return first.groupBy("cohort_month", F.col("month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_sales").alias("total_sales"),
    ).withColumn("months_since",
                 F.months_between("order_month", "cohort_month").cast("int"))
