"""Customers and products as they were on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators.ordering import asc, columns
from .silver import CUSTOMER_TIES, latest_per_key


def customer_history(raw: DataFrame) -> DataFrame:
    """Every customer's record versions with the days on which each was valid.

    An id has one version for each record date, chosen among that date's rows as
    silver does. An undated version comes last and is current; the end of the
    version before it is unknown. Versions are reduced to one per date
    before they are numbered, so no id brings more rows to a task than there are
    dates.
    """
    versions = latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id", "cst_create_date"],
                              CUSTOMER_TIES)
    by_date = Window.partitionBy("cst_id").orderBy(*columns([asc("cst_create_date")]))
    return versions.select(
        F.col("cst_id").alias("customer_id"),
        F.row_number().over(by_date).alias("version"),
        F.col("cst_key").alias("customer_number"),
        text.strip("cst_firstname").alias("first_name"),
        text.strip("cst_lastname").alias("last_name"),
        text.decode_marital_status("cst_marital_status").alias("marital_status"),
        text.decode_crm_gender("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(by_date).alias("is_current"),
    )


def historical_sales_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each silver sales line with the product version of its order date and its profit at that cost.

    The version is looked up once for each product number and day on which it
    sold. Of several versions valid on that day, the one that started last
    counts, then the one with the largest id, name and cost. Lines without such a
    version, or without a date, stay with NULLs.
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    days = dated.select(F.col("sls_prd_key").alias("_number"), F.col("sls_order_dt").alias("_day")).distinct()
    version = F.struct("prd_start_dt", "prd_id", "prd_nm", "prd_cost")
    valid = (F.col("_number").eqNullSafe(F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("_day"))
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("_day"))))
    found = (days.join(products.where(F.col("prd_start_dt").isNotNull()), valid)
             .groupBy("_number", "_day").agg(F.max(version).alias("_version")))
    joined = dated.join(found, F.col("sls_prd_key").eqNullSafe(F.col("_number"))
                        & (F.col("sls_order_dt") == F.col("_day")), "left")
    undated = sales.where(F.col("sls_order_dt").isNull()).withColumn(
        "_version", F.lit(None).cast(found.schema["_version"].dataType))
    cost = F.coalesce("sls_quantity", F.lit(0)).cast("long") * F.col("_version.prd_cost")
    return joined.drop("_number", "_day").unionByName(undated).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        F.col("_version.prd_id").alias("product_id"), F.col("_version.prd_nm").alias("product_name"),
        F.col("_version.prd_cost").alias("unit_cost"),
        F.col("_version.prd_start_dt").alias("version_start"),
        (F.col("sls_sales") - cost).alias("profit"),
    )
