"""Load pipelines: raw -> silver -> gold, partial reloads and the KPI reports.

These are ordinary functions chaining Spark reads and writes. Each stored
table is replaced as a whole, so a rerun after a stopped run ends with
exactly the tables one clean run stores. Silver is stored (not fused into
the gold plan) so gold can be rebuilt, and single silver tables reloaded,
without touching the rest.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..config import join_path
from ..sources.raw import as_source
from ..sources.schemas import RAW_TABLES
from ..sources.warehouse import Warehouse
from . import gold, kpi
from .silver import SILVER_BUILDS, build_silver, load_time

log = logging.getLogger(__name__)

SILVER = "silver"
GOLD = "gold"
REPORTS = "reports"


@dataclass
class LoadResult:
    """What a load stored: rows per table, orphans, key map sizes, key faults and elapsed time."""

    rows: list[tuple]
    schema: str
    orphans: dict = field(default_factory=dict)
    elapsed_seconds: float = 0.0
    key_maps: dict = field(default_factory=dict)
    violations: dict = field(default_factory=dict)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, self.schema)


def _warehouse(spark: SparkSession, warehouse):
    """A folder path becomes a Parquet ``Warehouse``; warehouse objects pass through."""
    return Warehouse(spark, warehouse) if isinstance(warehouse, str) else warehouse


def _resolve_times(as_of, load_ts):
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    as_of = as_of or load_ts.date()
    return as_of, load_ts


def run_concurrently(jobs: dict, max_workers: int = 6) -> dict:
    """Run independent Spark jobs from driver threads; re-raise the first error.

    Independent table builds then share the cluster instead of queueing,
    which matters when some of them are small.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def _load_silver_table(spark, raw_dir, wh: Warehouse, table: str, as_of, load_ts) -> int:
    raw = as_source(raw_dir).read(spark, table)
    return wh.write(build_silver(table, raw, as_of=as_of, load_ts=load_ts), SILVER, table)


def silver_load(spark: SparkSession, raw_dir, warehouse, as_of=None,
                load_ts=None) -> LoadResult:
    """Clean the six raw tables into six stored silver tables.

    ``raw_dir`` is a folder of ``<table>.parquet`` extracts or any raw source
    with a ``read(spark, table)`` method (for example ``jdbc.RawDatabase``).
    """
    started = time.monotonic()
    wh = _warehouse(spark, warehouse)
    wh.checkpoints()
    as_of, load_ts = _resolve_times(as_of, load_ts)
    counts = run_concurrently({
        table: (lambda t=table: _load_silver_table(spark, raw_dir, wh, t, as_of, load_ts))
        for table in SILVER_BUILDS
    })
    rows = []
    for table, (summary_name, _) in SILVER_BUILDS.items():
        log.info("silver %s: %d rows", table, counts[table])
        rows.append((summary_name, counts[table]))
    return LoadResult(rows, "name string, rows bigint",
                      elapsed_seconds=time.monotonic() - started)


def stored_key_maps(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The customer and product key maps that the last gold load stored."""
    return (wh.read(GOLD, "customer_key_map").drop("dwh_create_date"),
            wh.read(GOLD, "product_key_map").drop("dwh_create_date"))


def gold_reload(spark: SparkSession, warehouse, load_ts=None,
                detect_hot_keys: bool = True, target=None) -> LoadResult:
    """Rebuild the gold tables from stored silver; silver is left unchanged.

    They are stored in ``target`` if given, else in the same warehouse.
    Both dimensions are stored before the fact is keyed against the stored
    copies. Keyed lines go to ``fact_sales``; lines lacking a key go to
    ``rejected_sales`` beside it, found from the distinct unknown keys so
    the lines are not keyed twice. Broken key rules are logged and returned; the
    fact's own keys are left to ``checked_gold_load``.
    """
    started = time.monotonic()
    wh = _warehouse(spark, warehouse)
    wh.checkpoints()
    out = _warehouse(spark, target or wh)
    _, load_ts = _resolve_times(None, load_ts)
    s = {t: wh.read(SILVER, t) for t in RAW_TABLES}

    dims = run_concurrently({
        "dim_customers": lambda: out.write(
            gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"],
                               load_ts=load_ts), GOLD, "dim_customers"),
        "dim_products": lambda: out.write(
            gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], load_ts=load_ts),
            GOLD, "dim_products"),
    })
    n_cust, n_prod = dims["dim_customers"], dims["dim_products"]

    # The key maps are aggregates of the stored dimensions; store them once so
    # keying, quarantine and later readers share one computation.
    key_maps = run_concurrently({
        "customer_key_map": lambda: out.write(
            gold.customer_key_map(out.read(GOLD, "dim_customers")).withColumn(
                "dwh_create_date", load_time(load_ts)), GOLD, "customer_key_map"),
        "product_key_map": lambda: out.write(
            gold.product_key_map(out.read(GOLD, "dim_products")).withColumn(
                "dwh_create_date", load_time(load_ts)), GOLD, "product_key_map"),
    })
    cmap, pmap = stored_key_maps(out)
    sales = s["crm_sales_details"].drop("dwh_create_date")
    hot = gold.sales_hot_keys(sales, detect_hot_keys)
    resolved = gold.resolve_with_maps(sales, cmap, pmap, hot=hot)
    n_fact = out.write(gold.fact_rows(resolved, load_ts), GOLD, "fact_sales")
    out.write(gold.unknown_key_lines(sales, cmap, pmap, load_ts, hot=hot), GOLD,
             "rejected_sales")

    orphans = gold.orphan_report(out.read(GOLD, "rejected_sales")).first().asDict()
    if orphans["skipped"]:
        log.warning("fact load skipped %d lines (%d unknown customers, %d unknown products)",
                    orphans["skipped"], orphans["missing_customers"], orphans["missing_products"])
    checks = gold.key_integrity_check(*(out.read(GOLD, t) for t in (
        "dim_customers", "dim_products", "fact_sales")), sale_keys=False)
    violations = {r["check"]: r["violations"] for r in checks.collect() if r["violations"]}
    if violations:
        log.error("gold tables break key rules: %s", violations)
    elapsed = time.monotonic() - started
    log.info("gold load took %.1f s", elapsed)
    rows = [("dim_customers", n_cust), ("dim_products", n_prod), ("fact_sales", n_fact)]
    return LoadResult(rows, "name string, rows bigint", orphans, elapsed, key_maps, violations)


GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "customer_key_map", "product_key_map",
               "rejected_sales")


def checked_gold_load(spark: SparkSession, warehouse, staging=None, load_ts=None) -> DataFrame:
    """Rebuild gold from stored silver and put it into use only if its keys are sound.

    New gold is built in the warehouse ``staging`` (default: the folder ``staged``
    inside a Parquet warehouse, overwritten by each load) and checked there. If
    no row breaks a key rule, all its tables replace the ones in use; otherwise
    those stay as they are and the failure is logged. Returns, for each
    table: rows, natural keys, violations and whether it was published.
    """
    wh = _warehouse(spark, warehouse)
    staged = _warehouse(spark, staging or join_path(wh.root, "staged"))
    gold_reload(spark, wh, load_ts=load_ts, target=staged)
    return publish_gold(spark, staged, wh)


def publish_gold(spark: SparkSession, staged, warehouse) -> DataFrame:
    """Check the gold tables of ``staged`` and copy them to ``warehouse`` if none breaks a key rule."""
    staged, wh = _warehouse(spark, staged), _warehouse(spark, warehouse)
    report = gold.key_violations(*(staged.read(GOLD, t) for t in GOLD_TABLES[:3])).collect()
    sound = not any(r["violations"] for r in report)
    if sound:
        run_concurrently({t: (lambda t=t: wh.write(staged.read(GOLD, t), GOLD, t)) for t in GOLD_TABLES})
    else:
        log.error("gold not published, rows that break key rules: %s",
                  {r["table_name"]: r["violations"] for r in report})
    return spark.createDataFrame(
        [(*r, sound) for r in report],
        "table_name string, rows bigint, natural_keys bigint, violations bigint, published boolean")


def full_load(spark: SparkSession, raw_dir: str, warehouse, as_of=None, load_ts=None,
              detect_hot_keys: bool = True) -> LoadResult:
    """Refresh silver then gold; nine rows of (layer, table_name, rows).

    Any error stops the run and propagates.
    """
    started = time.monotonic()
    as_of, load_ts = _resolve_times(as_of, load_ts)
    silver = silver_load(spark, raw_dir, warehouse, as_of=as_of, load_ts=load_ts)
    golds = gold_reload(spark, warehouse, load_ts=load_ts, detect_hot_keys=detect_hot_keys)
    names = dict(zip([v[0] for v in SILVER_BUILDS.values()], SILVER_BUILDS))
    rows = [(SILVER, names[name], n) for name, n in silver.rows]
    rows += [(GOLD, name, n) for name, n in golds.rows]
    elapsed = time.monotonic() - started
    log.info("full load took %.1f s", elapsed)
    return LoadResult(rows, "layer string, table_name string, rows bigint", golds.orphans,
                      elapsed, golds.key_maps, golds.violations)


def single_table_reload(spark: SparkSession, raw_dir: str, warehouse, table_name: str,
                        as_of=None, load_ts=None) -> LoadResult:
    """Reload one silver table by its raw name; everything else is untouched.

    An unknown name raises before anything is read or written.
    """
    if table_name not in SILVER_BUILDS:
        raise ValueError(
            f"unknown table {table_name!r}; valid names: {', '.join(SILVER_BUILDS)}")
    started = time.monotonic()
    wh = _warehouse(spark, warehouse)
    wh.checkpoints()
    as_of, load_ts = _resolve_times(as_of, load_ts)
    n = _load_silver_table(spark, raw_dir, wh, table_name, as_of, load_ts)
    return LoadResult([(table_name, n)], "table_name string, rows bigint",
                      elapsed_seconds=time.monotonic() - started)


def gold_tables(spark: SparkSession, warehouse) -> dict[str, DataFrame]:
    wh = _warehouse(spark, warehouse)
    return {t: wh.read(GOLD, t) for t in ("dim_customers", "dim_products", "fact_sales")}


def report_tables(fact: DataFrame, products: DataFrame, customers: DataFrame) -> dict:
    """The nine reports, each a mapping of table name -> DataFrame builder.

    Category, country and month aggregates are shared between the reports
    that read them (built lazily once per report run).
    """
    shared: dict[str, DataFrame] = {}

    def by_category():
        if "category" not in shared:
            shared["category"] = kpi.category_revenue(fact, products).persist()
        return shared["category"]

    def by_country():
        if "country" not in shared:
            shared["country"] = kpi.country_revenue(fact, customers).persist()
        return shared["country"]

    def by_month():
        if "month" not in shared:
            shared["month"] = kpi.monthly(fact).persist()
        return shared["month"]

    reports = {
        "kpi_dashboard_summary": {
            "kpi_summary_totals": lambda: kpi.kpi_summary_totals(fact),
            "kpi_top_category": lambda: kpi.kpi_top_category(fact, products, by_category()),
            "kpi_top_country": lambda: kpi.kpi_top_country(fact, customers, by_country()),
            "kpi_top5_categories": lambda: kpi.kpi_top5_categories(fact, products, by_category()),
            "kpi_top5_countries": lambda: kpi.kpi_top5_countries(fact, customers, by_country()),
            "kpi_monthly_revenue": lambda: kpi.kpi_monthly_revenue(fact, by_month()),
        },
        "kpi_sales_by_category": {
            "kpi_sales_by_category": lambda: kpi.kpi_sales_by_category(fact, products,
                                                                        by_category())},
        "kpi_sales_by_country": {
            "kpi_sales_by_country": lambda: kpi.kpi_sales_by_country(fact, customers,
                                                                      by_country())},
        "kpi_sales_over_time": {
            "kpi_sales_over_time": lambda: kpi.kpi_sales_over_time(fact, by_month())},
        "kpi_top_products": {"kpi_top_products": lambda: kpi.kpi_top_products(fact, products)},
        "kpi_top_customers": {
            "kpi_top_customers": lambda: kpi.kpi_top_customers(fact, customers)},
        "kpi_sales_by_gender": {
            "kpi_sales_by_gender": lambda: kpi.kpi_sales_by_gender(fact, customers)},
        "kpi_sales_by_product_line": {
            "kpi_sales_by_product_line": lambda: kpi.kpi_sales_by_product_line(fact, products)},
        "kpi_sales_by_marital_status": {
            "kpi_sales_by_marital_status": lambda: kpi.kpi_sales_by_marital_status(
                fact, customers)},
    }
    return reports, shared


def kpi_reports(spark: SparkSession, warehouse, output=None) -> list[tuple[str, str]]:
    """Run the nine reports over stored gold, storing every result table.

    Returns (report, status) pairs; a failing report is recorded as
    'failed' and the others still run.
    """
    wh = _warehouse(spark, warehouse)
    out = _warehouse(spark, output) if output is not None else wh
    statuses = []
    try:
        g = gold_tables(spark, wh)
        reports, shared = report_tables(g["fact_sales"], g["dim_products"], g["dim_customers"])
    except Exception:
        log.exception("gold tables could not be read")
        return [(name, "failed") for name in REPORT_NAMES]
    try:
        for report, tables in reports.items():
            try:
                for table, build in tables.items():
                    out.write(build(), f"{REPORTS}/{report}", table)
                statuses.append((report, "ok"))
            except Exception:
                log.exception("report %s failed", report)
                statuses.append((report, "failed"))
    finally:
        for df in shared.values():
            df.unpersist()
    return statuses


REPORT_NAMES = (
    "kpi_dashboard_summary", "kpi_sales_by_category", "kpi_sales_by_country",
    "kpi_sales_over_time", "kpi_top_products", "kpi_top_customers", "kpi_sales_by_gender",
    "kpi_sales_by_product_line", "kpi_sales_by_marital_status",
)


def run_gold_sql(spark: SparkSession, warehouse, sql: str) -> DataFrame:
    """Run caller SQL over the stored gold tables, registered as temp views."""
    for name, df in gold_tables(spark, warehouse).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
