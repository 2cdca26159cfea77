"""Query entry points: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` is a folder holding the six raw extracts as
``<table>.parquet``. Column rules and silver builds run straight off the raw
tables. Gold queries run over a warehouse built from ``raw_dir`` by
``loads.full_load`` once per Spark application and state of the raw files, stored under the
session's warehouse root (``config.warehouse_root``), and read back, the
way a data team runs reports on stored gold.

The as-of date for birth-date checks is the run date, and the load time is
the time of the load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, join_path, warehouse_root
from ..functions import dates, measures, text
from ..sources import raw as raw_source
from ..sources.warehouse import Warehouse
from . import analyses, baskets, buyers, duplicates, forecast, gold, history, kpi, loads, quality, silver

# State of the inputs and warehouse folder, by application and raw folder.
_GOLD_BUILT: dict[tuple[str, str], tuple[tuple, str]] = {}


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh warehouse folder under the session's warehouse root."""
    root = join_path(warehouse_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return Warehouse(spark, root)


def _checkpoints(spark: SparkSession) -> None:
    ensure_checkpoint_dir(spark, join_path(warehouse_root(spark), "_checkpoints"))


def _inputs_digest(spark: SparkSession, raw_dir: str) -> tuple:
    """Number and digest of the raw files' names, sizes and times; reads no contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([raw_source.raw_path(raw_dir, t) for t in raw_source.BRONZE]))
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(
        F.xxhash64("path", "length", "modificationTime"))).first())


def built_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """Warehouse fully loaded from ``raw_dir``.

    A build serves later calls of the same application until a raw file or
    the run date changes.
    """
    key = (spark.sparkContext.applicationId, raw_dir)
    state = (_today(), *_inputs_digest(spark, raw_dir))
    if key not in _GOLD_BUILT or _GOLD_BUILT[key][0] != state:
        wh = new_warehouse(spark, "warehouse")
        loads.full_load(spark, raw_dir, wh)
        _GOLD_BUILT[key] = state, wh.root
    return Warehouse(spark, _GOLD_BUILT[key][1])


def _raw(spark, raw_dir, table) -> DataFrame:
    return raw_source.read_raw(spark, raw_dir, table)


def _gold(spark, raw_dir):
    wh = built_warehouse(spark, raw_dir)
    return (wh.read("gold", "fact_sales"), wh.read("gold", "dim_products"),
            wh.read("gold", "dim_customers"))


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# ---- column rules ----------------------------------------------------------------


def trim_names(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_cust_info").select(
        "cst_id", "cst_firstname", "cst_lastname",
        text.strip("cst_firstname").alias("first_name"),
        text.strip("cst_lastname").alias("last_name"))


def decode_marital_status(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_cust_info").select(
        "cst_id", "cst_marital_status",
        text.decode_marital_status("cst_marital_status").alias("marital_status"))


def decode_crm_gender(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_cust_info").select(
        "cst_id", "cst_gndr", text.decode_crm_gender("cst_gndr").alias("gender"))


def decode_erp_gender(spark, raw_dir):
    return _raw(spark, raw_dir, "erp_cust_az12").select(
        "cid", "gen", text.decode_erp_gender("gen").alias("gender"))


def decode_product_line(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_prd_info").select(
        "prd_id", "prd_line", text.decode_product_line("prd_line").alias("product_line"))


def normalize_country(spark, raw_dir):
    return _raw(spark, raw_dir, "erp_loc_a101").select(
        "cid", "cntry", text.normalize_country("cntry").alias("country"))


def strip_id_prefix(spark, raw_dir):
    return _raw(spark, raw_dir, "erp_cust_az12").select(
        "cid", text.strip_id_prefix("cid").alias("customer_number"))


def strip_id_dashes(spark, raw_dir):
    return _raw(spark, raw_dir, "erp_loc_a101").select(
        "cid", text.strip_id_dashes("cid").alias("customer_number"))


def derive_category_id(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_prd_info").select(
        "prd_id", "prd_key", text.derive_category_id("prd_key").alias("cat_id"))


def derive_product_number(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_prd_info").select(
        "prd_id", "prd_key", text.derive_product_number("prd_key").alias("product_number"))


def parse_int_dates(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        dates.parse_yyyymmdd("sls_order_dt").alias("order_date"),
        dates.parse_yyyymmdd("sls_ship_dt").alias("ship_date"),
        dates.parse_yyyymmdd("sls_due_dt").alias("due_date"))


def repair_sales_amount(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
        measures.repaired_amount("sls_quantity", "sls_price").alias("sales_amount"))


def repair_unit_price(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_quantity", "sls_price",
        measures.repaired_price("sls_quantity", "sls_price").alias("price"))


def null_future_birthdate(spark, raw_dir, as_of=None):
    return _raw(spark, raw_dir, "erp_cust_az12").select(
        "cid", "bdate", dates.null_after("bdate", as_of or _today()).alias("birthdate"))


def default_zero_cost(spark, raw_dir):
    return _raw(spark, raw_dir, "crm_prd_info").select(
        "prd_id", "prd_cost", text.default_zero("prd_cost").cast("int").alias("cost"))


def default_blank_text(spark, raw_dir):
    return _raw(spark, raw_dir, "erp_px_cat_g1v2").select(
        "id", text.default_blank("cat").alias("category"),
        text.default_blank("subcat").alias("subcategory"),
        text.default_blank("maintenance").alias("maintenance"))


def bronze_schema_check(spark, raw_dir):
    return raw_source.bronze_schema_check(spark, raw_dir)


# ---- silver ----------------------------------------------------------------------


def silver_customers(spark, raw_dir):
    return silver.silver_customers(_raw(spark, raw_dir, "crm_cust_info"))


def silver_products(spark, raw_dir):
    _checkpoints(spark)
    return silver.silver_products(_raw(spark, raw_dir, "crm_prd_info"))


def silver_sales(spark, raw_dir):
    return silver.silver_sales(_raw(spark, raw_dir, "crm_sales_details"))


def silver_demographics(spark, raw_dir, as_of=None):
    return silver.silver_demographics(_raw(spark, raw_dir, "erp_cust_az12"),
                                      as_of=as_of or _today())


def silver_locations(spark, raw_dir):
    return silver.silver_locations(_raw(spark, raw_dir, "erp_loc_a101"))


def silver_categories(spark, raw_dir):
    return silver.silver_categories(_raw(spark, raw_dir, "erp_px_cat_g1v2"))


def current_product_versions(spark, raw_dir):
    _checkpoints(spark)
    return gold.current_product_versions(
        silver.silver_products(_raw(spark, raw_dir, "crm_prd_info")))


# ---- gold ------------------------------------------------------------------------


def dim_customers(spark, raw_dir):
    return built_warehouse(spark, raw_dir).read("gold", "dim_customers")


def dim_products(spark, raw_dir):
    return built_warehouse(spark, raw_dir).read("gold", "dim_products")


def fact_sales(spark, raw_dir):
    return built_warehouse(spark, raw_dir).read("gold", "fact_sales")


def rejected_sales(spark, raw_dir):
    return built_warehouse(spark, raw_dir).read("gold", "rejected_sales").drop(
        "dwh_create_date")


def customer_key_map(spark, raw_dir):
    return loads.stored_key_maps(built_warehouse(spark, raw_dir))[0]


def product_key_map(spark, raw_dir):
    return loads.stored_key_maps(built_warehouse(spark, raw_dir))[1]


def orphan_report(spark, raw_dir):
    return gold.orphan_report(built_warehouse(spark, raw_dir).read("gold", "rejected_sales"))


def key_integrity_check(spark, raw_dir):
    fact, products, customers = _gold(spark, raw_dir)
    return gold.key_integrity_check(customers, products, fact)


def sales_star_view(spark, raw_dir):
    fact, products, customers = _gold(spark, raw_dir)
    return gold.star_view(fact, products, customers)


def dim_customer_fanout(spark, raw_dir):
    return gold.dim_customer_fanout(dim_customers(spark, raw_dir))


def product_number_conflicts(spark, raw_dir):
    return gold.product_number_conflicts(dim_products(spark, raw_dir))


# ---- pipelines -------------------------------------------------------------------


def full_load(spark, raw_dir, warehouse=None, as_of=None, load_ts=None):
    wh = warehouse or new_warehouse(spark, "full-load")
    return loads.full_load(spark, raw_dir, wh, as_of, load_ts).to_df(spark)


def silver_load(spark, raw_dir, warehouse=None, as_of=None, load_ts=None):
    wh = warehouse or new_warehouse(spark, "silver-load")
    return loads.silver_load(spark, raw_dir, wh, as_of, load_ts).to_df(spark)


def gold_reload(spark, raw_dir):
    wh = new_warehouse(spark, "gold-reload")
    loads.silver_load(spark, raw_dir, wh)
    return loads.gold_reload(spark, wh).to_df(spark)


def checked_gold_load(spark, raw_dir):
    wh = new_warehouse(spark, "checked-gold")
    loads.silver_load(spark, raw_dir, wh)
    return loads.checked_gold_load(spark, wh)


def kpi_reports(spark, raw_dir, output=None):
    wh = built_warehouse(spark, raw_dir)
    out = output or new_warehouse(spark, "reports")
    statuses = loads.kpi_reports(spark, wh, out)
    return spark.createDataFrame(statuses, "report string, status string")


# Example of caller SQL over gold: revenue and orders per order year.
EXAMPLE_GOLD_SQL = """
SELECT year(order_date) AS order_year,
       SUM(CAST(sales_amount AS BIGINT)) AS total_sales,
       COUNT(DISTINCT order_number) AS nb_orders
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY year(order_date)
ORDER BY order_year
"""


def ad_hoc_gold_query(spark, raw_dir, sql: str = EXAMPLE_GOLD_SQL):
    return loads.run_gold_sql(spark, built_warehouse(spark, raw_dir), sql)


# ---- KPIs ------------------------------------------------------------------------


def kpi_sales_by_category(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.kpi_sales_by_category(fact, products)


def kpi_sales_by_country(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_sales_by_country(fact, customers)


def kpi_sales_over_time(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.kpi_sales_over_time(fact)


def kpi_top_products(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.kpi_top_products(fact, products)


def kpi_top_customers(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_top_customers(fact, customers)


def kpi_sales_by_gender(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_sales_by_gender(fact, customers)


def kpi_sales_by_product_line(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.kpi_sales_by_product_line(fact, products)


def kpi_sales_by_marital_status(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_sales_by_marital_status(fact, customers)


def kpi_summary_totals(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.kpi_summary_totals(fact)


def kpi_top_category(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.kpi_top_category(fact, products)


def kpi_top_country(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_top_country(fact, customers)


def kpi_top5_categories(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.kpi_top5_categories(fact, products)


def kpi_top5_countries(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.kpi_top5_countries(fact, customers)


def kpi_monthly_revenue(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.kpi_monthly_revenue(fact)


def kpi_display_labels(spark, raw_dir):
    fact, products, customers = _gold(spark, raw_dir)
    return kpi.kpi_display_labels(fact, products, customers)


def approx_summary_totals(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.approx_summary_totals(fact)


def approx_sales_over_time(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.approx_sales_over_time(fact)


def customer_revenue(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.customer_revenue(fact)


def product_revenue(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.product_revenue(fact, products)


def monthly_revenue_by_country(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.monthly_revenue_by_country(fact, customers)


def monthly_revenue_by_category(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.monthly_revenue_by_category(fact, products)


def top_products_per_category(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.top_products_per_category(fact, products)


def top_customers_per_country(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.top_customers_per_country(fact, customers)


def sales_by_segment(spark, raw_dir):
    fact, _, customers = _gold(spark, raw_dir)
    return kpi.sales_by_segment(fact, customers)


def category_by_product_line(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return kpi.category_by_product_line(fact, products)


def order_totals(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.order_totals(fact)


def customer_cohorts(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return kpi.customer_cohorts(fact)


def repaired_sales_audit(spark, raw_dir):
    return quality.repaired_sales_audit(_raw(spark, raw_dir, "crm_sales_details"))


def customer_profile_conflicts(spark, raw_dir):
    wh = built_warehouse(spark, raw_dir)
    return quality.customer_profile_conflicts(
        wh.read("silver", "crm_cust_info"), wh.read("silver", "erp_cust_az12"),
        wh.read("silver", "erp_loc_a101"))


def late_sales_lines(spark, raw_dir):
    return quality.late_sales_lines(spark, raw_dir)


def late_arrivals_by_month(spark, raw_dir):
    return quality.late_arrivals_by_month(spark, raw_dir)


def product_version_history(spark, raw_dir):
    return quality.product_version_history(
        built_warehouse(spark, raw_dir).read("silver", "crm_prd_info"))


def raw_data_profile(spark, raw_dir):
    return quality.raw_data_profile({t: _raw(spark, raw_dir, t) for t in raw_source.BRONZE})


# ---- analyses and history ----------------------------------------------------------


def monthly_profit_by_category(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return analyses.monthly_profit_by_category(fact, products)


def late_deliveries_by_month(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return analyses.late_deliveries_by_month(fact)


def products_bought_together(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return analyses.products_bought_together(fact, products)


def customer_rfm_scores(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    _checkpoints(spark)
    return analyses.customer_rfm_scores(fact)


def exact_amount_percentiles(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return analyses.exact_amount_percentiles(fact, products)


def suspect_sales_lines(spark, raw_dir, factor: int = 100):
    fact, products, _ = _gold(spark, raw_dir)
    return analyses.suspect_sales_lines(fact, products, factor)


def purchase_spells(spark, raw_dir, gap: int = 90):
    fact, _, _ = _gold(spark, raw_dir)
    return analyses.purchase_spells(fact, gap)


def customer_survival(spark, raw_dir, gap: int = 180):
    fact, _, _ = _gold(spark, raw_dir)
    return analyses.customer_survival(fact, gap)


def daily_order_backlog(spark, raw_dir):
    fact, _, _ = _gold(spark, raw_dir)
    return analyses.daily_order_backlog(fact)


def frequent_product_sets(spark, raw_dir, min_orders: int = 5):
    fact, products, _ = _gold(spark, raw_dir)
    _checkpoints(spark)
    return baskets.frequent_product_sets(fact, products, min_orders)


def category_forecast(spark, raw_dir):
    fact, products, _ = _gold(spark, raw_dir)
    return forecast.category_forecast(fact, products)


def buyers_in_any_period(spark, raw_dir):
    """Store the daily summaries of buyers, then answer every period of whole months from them."""
    fact, _, _ = _gold(spark, raw_dir)
    summaries = new_warehouse(spark, "buyers")
    buyers.store_daily_buyers(fact, summaries)
    return buyers.buyers_by_months(summaries)


def duplicate_customers(spark, raw_dir):
    _checkpoints(spark)
    return duplicates.duplicate_customers(silver_customers(spark, raw_dir), silver_demographics(spark, raw_dir))


def customer_history(spark, raw_dir):
    return history.customer_history(_raw(spark, raw_dir, "crm_cust_info"))


def historical_sales_profit(spark, raw_dir):
    return history.historical_sales_profit(silver_sales(spark, raw_dir), silver_products(spark, raw_dir))


def single_table_reload(spark, raw_dir, table_name: str = "crm_sales_details"):
    """Load silver into a new warehouse, then reload ``table_name`` alone.

    An unknown name is rejected before anything is written.
    """
    if table_name not in loads.SILVER_BUILDS:
        raise ValueError(f"unknown table {table_name!r}; valid names: {', '.join(loads.SILVER_BUILDS)}")
    wh = new_warehouse(spark, "single-reload")
    loads.silver_load(spark, raw_dir, wh)
    return loads.single_table_reload(spark, raw_dir, wh, table_name).to_df(spark)
