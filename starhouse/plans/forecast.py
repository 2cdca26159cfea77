"""Revenue forecasts per product category from its trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from .analyses import usual_amounts


def category_forecast(fact: DataFrame, products: DataFrame, factor: int = 100) -> DataFrame:
    """Each category's revenue in the twelve months after the last one with sales.

    The model is a level for each month of the year plus a common slope, fitted
    by least squares to the category's monthly revenue since its first sale;
    months without sales count as 0. Lines over ``factor`` times their product's
    usual amount are left out, as are categories with less than 24 months.
    """
    amounts = fact.where("order_date is not null").groupBy(
        "product_key", month_start("order_date").alias("month"), "sales_amount").agg(
        F.count(F.lit(1)).alias("_lines"))
    known = products.select("product_key", "category").join(usual_amounts(fact), "product_key", "left")
    amount = F.col("sales_amount").cast("long")
    is_suspect = F.coalesce(F.abs(amount) > factor * F.col("usual_amount"), F.lit(False))
    sales = amounts.join(known, "product_key").where(~is_suspect).groupBy("category", "month").agg(
        F.coalesce(F.sum(amount * F.col("_lines")), F.lit(0)).alias("sales"))
    return seasonal_forecast(sales)


def seasonal_forecast(sales: DataFrame) -> DataFrame:
    """``category, month, forecast, last_year_sales`` from one row of ``sales`` per category and month.

    With a level for each month of the year, the slope depends only on how
    sales and time differ from their means over the same month of all years, so
    sums are enough and no category's series has to meet in one task.
    """
    last = sales.select(F.max("month")).scalar()
    months = (sales.groupBy("category").agg(F.min("month").alias("_first"))
              .select("category", F.sequence("_first", last, F.expr("interval 1 month")).alias("_months"))
              .where(F.size("_months") >= 24)
              .select("category", F.posexplode("_months").alias("_t", "month")))
    of = sales.select(F.col("category").alias("_of"), F.col("month").alias("_in"), "sales")
    series = months.join(of, F.col("category").eqNullSafe(F.col("_of")) & (F.col("month") == F.col("_in")), "left")
    same_month = Window.partitionBy("category", F.month("month"))
    series = (series.withColumn("sales", F.coalesce("sales", F.lit(0)))
              .withColumns({"_mean_t": F.avg("_t").over(same_month), "_mean": F.avg("sales").over(same_month)})
              .withColumn("_off", F.col("_t") - F.col("_mean_t")))
    by_month = series.groupBy("category", F.month("month").alias("_month")).agg(
        F.max("month").alias("month"), F.max("_t").alias("_t"), F.max_by("sales", "_t").alias("last_year_sales"),
        F.first("_mean_t").alias("_mean_t"), F.first("_mean").alias("_mean"),
        F.sum(F.col("_off") * (F.col("sales") - F.col("_mean"))).alias("_xy"),
        F.sum(F.col("_off") * F.col("_off")).alias("_xx"))
    whole = Window.partitionBy("category")
    slope = F.sum("_xy").over(whole) / F.sum("_xx").over(whole)
    return by_month.select(
        "category", F.add_months("month", 12).alias("month"),
        (F.col("_mean") + slope * (F.col("_t") + 12 - F.col("_mean_t"))).alias("forecast"), "last_year_sales")
