"""Adding a delivery of customers and sales lines to a stored warehouse.

A full load reads every sales line and numbers the customers anew. An increment
leaves stored fact lines where they are: it keeps the surrogate keys they carry,
appends the delivery's lines, and admits quarantined lines whose customer has
arrived. Only tables that grow with customers, not with sales, are replaced.

The work has two phases, so that a stopped run can be repeated. First all new
contents are built in the folder ``incoming/<delivery>`` of the warehouse, while
the tables in use stay as they are. Once they are complete, they are put into
use. Repeating a delivery that was built goes on with the second phase; lines
that already carry the delivery's load time are not appended again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import join_path
from ..operators.ordering import asc, columns, desc
from ..operators.sequence import dense_key
from ..sources.raw import as_source
from ..sources.schemas import GOLD as GOLD_SCHEMAS
from ..sources.schemas import conform
from ..sources.warehouse import Warehouse
from . import gold, silver
from .loads import GOLD, SILVER, run_concurrently, stored_key_maps

log = logging.getLogger(__name__)

# Replaced as a whole, and appended to.
_REPLACED = ((SILVER, "crm_cust_info"), (GOLD, "dim_customers"), (GOLD, "customer_key_map"), (GOLD, "rejected_sales"))
_APPENDED = ((SILVER, "crm_sales_details"), (GOLD, "fact_sales"))
_STATE = "incoming"


def add_delivery(spark: SparkSession, delivery, warehouse: Warehouse | str, name: str, load_ts=None) -> dict[str, int]:
    """Bring a fully loaded warehouse up to date with new customer records and sales lines.

    ``delivery`` is a folder or raw source holding ``crm_cust_info`` and
    ``crm_sales_details``; the other tables stay as stored. ``name`` identifies
    the delivery: a repeated call with it never adds a line twice. Afterwards
    every silver and gold table holds what a full load of both deliveries
    stores, apart from surrogate keys and load times, if the records of a
    customer that arrived in different deliveries have different dates (of two
    with one date, the cleaned values decide). Stored fact lines keep their
    keys, and all lines of a customer share one key, which the stored
    ``customer_key_map`` holds. Returns the rows appended per table.
    """
    wh = Warehouse(spark, warehouse) if isinstance(warehouse, str) else warehouse
    wh.checkpoints()
    built = Warehouse(spark, join_path(wh.root, "incoming", name))
    if not built.exists(_STATE, "ready"):
        _build(spark, as_source(delivery), wh, built, load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return _put_into_use(wh, built)


def _build(spark: SparkSession, delivery, wh: Warehouse, built: Warehouse, load_ts) -> None:
    """Everything that the delivery changes, without touching a table in use."""
    new_lines = silver.silver_sales(delivery.read(spark, "crm_sales_details"), load_ts)
    arrived = silver.silver_customers(delivery.read(spark, "crm_cust_info"), load_ts)
    run_concurrently({
        "sales": lambda: built.write(new_lines, SILVER, "crm_sales_details"),
        "customers": lambda: built.write(
            latest_customers(wh.read(SILVER, "crm_cust_info"), arrived), SILVER, "crm_cust_info"),
    })
    key_map, products = stored_key_maps(wh)
    customers = gold.customer_rows(built.read(SILVER, "crm_cust_info"), wh.read(SILVER, "erp_cust_az12"),
                                   wh.read(SILVER, "erp_loc_a101"))
    built.write(keep_customer_keys(customers, wh.read(GOLD, "dim_customers"), key_map, load_ts), GOLD, "dim_customers")
    dimension = built.read(GOLD, "dim_customers")
    # Known customers keep the key that their sales carry; only new ones get one here.
    added = gold.customer_key_map(dimension.join(key_map, "customer_id", "left_anti"))
    built.write(key_map.unionByName(added).withColumn("dwh_create_date", silver.load_time(load_ts)),
                GOLD, "customer_key_map")

    waiting = wh.read(GOLD, "rejected_sales").select(*(c for c in new_lines.columns if c != "dwh_create_date"))
    lines = built.read(SILVER, "crm_sales_details").drop("dwh_create_date").unionByName(waiting)
    customer_keys = built.read(GOLD, "customer_key_map").drop("dwh_create_date")
    hot = gold.sales_hot_keys(lines)
    keyed = gold.resolve_with_maps(lines, customer_keys, products, hot=hot)
    last_key = wh.read(GOLD, "fact_sales").select(F.coalesce(F.max("sale_key"), F.lit(0))).first()[0]
    fact = gold.fact_rows(keyed, load_ts).withColumn("sale_key", F.col("sale_key") + F.lit(last_key))
    built.write(fact, GOLD, "fact_sales")
    built.write(gold.unknown_key_lines(lines, customer_keys, products, load_ts, hot=hot), GOLD, "rejected_sales")
    built.write(spark.range(1).select(silver.load_time(load_ts).alias("load_time")), _STATE, "ready")


def latest_customers(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The newest of the stored and the delivered cleaned record of every customer id."""
    return silver.latest_per_key(stored.unionByName(arrived), "cst_id",
                                 [desc("cst_create_date", nulls_first=True), *silver.CUSTOMER_TIES])


def keep_customer_keys(rows: DataFrame, stored: DataFrame, key_map: DataFrame, load_ts=None) -> DataFrame:
    """Customer rows with the keys that the stored dimension gave them; new rows get new keys.

    Several rows of one customer are matched in order, last first, so that the
    row that a full load would give to sales gets the key that sales carry.
    """
    order = [("customer_id", asc), ("country", asc), ("gender", asc), ("birthdate", asc)]
    last_first = columns([desc(c, nulls_first=True) for c, _ in order[1:]])
    ranked = rows.withColumn("_nth", F.row_number().over(Window.partitionBy("customer_id").orderBy(*last_first)))
    in_use = (stored.select("customer_id", "customer_key")
              .join(key_map.select("customer_id", F.col("customer_key").alias("_used")), "customer_id", "left"))
    held = in_use.select("customer_id", "customer_key", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(
            F.desc(F.col("customer_key") == F.col("_used")), F.desc("customer_key"))).alias("_nth"))
    matched = ranked.join(held, ["customer_id", "_nth"], "left").drop("_nth")
    highest = stored.select(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    known = matched.where(F.col("customer_key").isNotNull())
    new = dense_key(matched.where(F.col("customer_key").isNull()).drop("customer_key"),
                    [kind(c) for c, kind in order], "customer_key")
    new = new.withColumn("customer_key", (F.col("customer_key") + F.lit(highest)).cast("int"))
    return conform(known.unionByName(new).withColumn("dwh_create_date", silver.load_time(load_ts)),
                   GOLD_SCHEMAS["dim_customers"])


def _put_into_use(wh: Warehouse, built: Warehouse) -> dict[str, int]:
    load_ts = built.read(_STATE, "ready").first()[0]
    # Dimensions and key map first: appended lines then always find their customer.
    for layer, table in _REPLACED[:3]:
        wh.write(built.read(layer, table), layer, table)
    appended = {}
    for layer, table in _APPENDED:
        stored = wh.read(layer, table).where(F.col("dwh_create_date") == F.lit(load_ts))
        appended[table] = 0 if stored.limit(1).count() else wh.append(built.read(layer, table), layer, table)
    for layer, table in _REPLACED[3:]:
        wh.write(built.read(layer, table), layer, table)
    log.info("delivery added %s", appended)
    return appended
