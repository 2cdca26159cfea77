"""Silver builds: each raw table cleaned into its silver form.

Every build is a pure function from the raw DataFrame (plus parameters) to
the silver DataFrame with the schema of ``schemas.SILVER``. Only the
customer dedup and the product version end dates shuffle; the others are
single-pass projections that stay inside one codegen stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, measures, text
from ..operators.ordering import asc, columns, desc
from ..operators.versions import next_in_group
from ..sources.schemas import SILVER, conform


# Order of customer rows that share id and date; the first one counts.
CUSTOMER_TIES = [asc("cst_key"), asc("cst_firstname"), asc("cst_lastname"),
                 asc("cst_marital_status"), asc("cst_gndr")]


def load_time(load_ts: dt.datetime | None):
    """The load-time column stamped on stored rows; None means now."""
    return F.lit(load_ts) if load_ts is not None else F.current_timestamp()


def latest_per_key(df: DataFrame, key: str | list[str], order_keys) -> DataFrame:
    """Keep the first row per ``key`` in the order of ``order_keys``.

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task sends at most one row per key and
    a key with many rows does not overload its reducer.
    """
    w = Window.partitionBy(key).orderBy(*columns(order_keys))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def silver_customers(raw: DataFrame, load_ts=None) -> DataFrame:
    """One cleaned row per customer id: the newest record wins.

    A NULL create date counts as newer than every date; remaining ties go
    to the smallest raw key, names and codes, so exact repeats collapse.
    Keys are not trimmed (they are join keys).
    """
    latest = latest_per_key(
        raw.where(F.col("cst_id").isNotNull()),
        "cst_id",
        [desc("cst_create_date", nulls_first=True), *CUSTOMER_TIES],
    )
    out = latest.select(
        "cst_id",
        "cst_key",
        text.strip("cst_firstname").alias("cst_firstname"),
        text.strip("cst_lastname").alias("cst_lastname"),
        text.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        text.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, SILVER["crm_cust_info"])


def silver_products(raw: DataFrame, load_ts=None, num_partitions: int | None = None) -> DataFrame:
    """Every product version with split key, default cost, decoded line, end date.

    Versions are grouped by the full raw key (before it is split) and
    ordered by start date, NULL last, then id; the end date is the next
    version's start minus one day. The end date is computed first because
    it needs the unsplit key.
    """
    with_next = next_in_group(
        raw,
        group_cols=["prd_key"],
        order_keys=[asc("prd_start_dt"), asc("prd_id"), asc("prd_nm"),
                    asc("prd_cost"), asc("prd_line")],
        value_col="prd_start_dt",
        out_col="_next_start",
        num_partitions=num_partitions,
    )
    out = with_next.select(
        "prd_id",
        text.derive_category_id("prd_key").alias("cat_id"),
        text.derive_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        text.default_zero("prd_cost").cast("int").alias("prd_cost"),
        text.decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        F.date_sub(F.col("_next_start"), 1).alias("prd_end_dt"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, SILVER["crm_prd_info"])


def silver_sales(raw: DataFrame, load_ts=None) -> DataFrame:
    """Every sales line with parsed dates and repaired amount and price.

    Nothing is filtered or deduplicated; a single projection, no shuffle.
    """
    out = raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        dates.parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        dates.parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        dates.parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        measures.repaired_amount("sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        measures.repaired_price("sls_quantity", "sls_price").alias("sls_price"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, SILVER["crm_sales_details"])


def silver_demographics(raw: DataFrame, as_of=None, load_ts=None) -> DataFrame:
    """ERP demographics: id prefix removed, future birth dates nulled, gender decoded."""
    out = raw.select(
        text.strip_id_prefix("cid").alias("cid"),
        dates.null_after("bdate", as_of).alias("bdate"),
        text.decode_erp_gender("gen").alias("gen"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, SILVER["erp_cust_az12"])


def silver_locations(raw: DataFrame, load_ts=None) -> DataFrame:
    """ERP locations: dashes removed from the id, country standardised."""
    out = raw.select(
        text.strip_id_dashes("cid").alias("cid"),
        text.normalize_country("cntry").alias("cntry"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, SILVER["erp_loc_a101"])


def silver_categories(raw: DataFrame, load_ts=None) -> DataFrame:
    """ERP categories copied unchanged."""
    out = raw.select("id", "cat", "subcat", "maintenance",
                     load_time(load_ts).alias("dwh_create_date"))
    return conform(out, SILVER["erp_px_cat_g1v2"])


# Raw table name -> (silver build, load-summary name), in building order.
SILVER_BUILDS = {
    "crm_cust_info": ("crm_customers", silver_customers),
    "crm_prd_info": ("crm_products", silver_products),
    "crm_sales_details": ("crm_sales", silver_sales),
    "erp_cust_az12": ("erp_customers", silver_demographics),
    "erp_loc_a101": ("erp_locations", silver_locations),
    "erp_px_cat_g1v2": ("erp_categories", silver_categories),
}


def build_silver(table: str, raw: DataFrame, as_of=None, load_ts=None) -> DataFrame:
    """Build the silver form of raw ``table``."""
    if table == "erp_cust_az12":
        return silver_demographics(raw, as_of=as_of, load_ts=load_ts)
    _, build = SILVER_BUILDS[table]
    return build(raw, load_ts=load_ts)
