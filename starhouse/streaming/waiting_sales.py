"""A stream of sales lines that wait for their customer's record.

Sales lines and customer records arrive as two streams, either one ahead of the
other. Every micro-batch stores its share of four tables, in folders named after
its batch id:

- ``customers``: ids of customers first met in this batch,
- ``held``: lines whose customer was unknown by then,
- ``admitted``: lines whose customer was known, and earlier held lines whose
  customer this batch brought,
- ``apart``: lines that can never be admitted, having no customer id or an
  unknown product.

A customer id is new in exactly one batch, so a held line is released once, however
many records its customer has. A batch reads only what earlier batches stored and
replaces its own folders, so one that is repeated after a stop gives the same
tables. Held lines are never rewritten; the ones still waiting are those whose
customer is in no batch (``still_waiting``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import join_path
from ..operators.lookup import hot_keys, lookup_join, mark_possible_matches
from ..plans import queries as batch_queries
from ..plans.silver import silver_sales
from ..sources.schemas import BRONZE, SILVER
from .sales_stream import SALES, read_sales_stream, run_until_done

CUSTOMERS = "crm_cust_info"
_LINE = T.StructType([f for f in SILVER[SALES].fields if f.name != "dwh_create_date"])
_CUSTOMER = T.StructType([T.StructField("customer_id", T.LongType())])


def run_waiting_sales_stream(spark: SparkSession, sales: str, customers: str, products: DataFrame, out: str,
                             checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Admit sales lines from folder ``sales`` once ``customers`` has brought their customer.

    ``products`` has the known product numbers as ``prd_key``; a line's number
    must equal one exactly, NULL matching NULL. Results are kept under ``out``.
    """
    lines = silver_sales(read_sales_stream(spark, sales, max_files_per_trigger)).select(*_LINE.names)
    records = spark.readStream.schema(BRONZE[CUSTOMERS])
    if max_files_per_trigger:
        records = records.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = records.parquet(customers).select(F.col("cst_id").alias("customer_id"))
    both = lines.withColumn("customer_id", F.lit(None).cast("long")).withColumn("is_line", F.lit(True)).unionByName(
        arrivals.withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    known_products = products.select(F.col("prd_key").alias("_number")).distinct().withColumn("_sold", F.lit(True))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _store_batch(batch, batch_id, known_products, out)
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_until_done(query)
    return query


def _store_batch(batch: DataFrame, batch_id: int, known_products: DataFrame, out: str) -> None:
    spark = batch.sparkSession

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = join_path(out, table, f"batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    earlier = stored(spark, out, "customers", before=batch_id)
    arrived = batch.where("not is_line and customer_id is not null").select("customer_id").distinct()
    new = write(arrived.join(earlier, "customer_id", "left_anti"), "customers")

    lines = batch.where("is_line").select(*_LINE.names)
    hot_customers, hot_products = hot_keys(lines, ["sls_cust_id", "sls_prd_key"])
    # Most lines can be admitted. Only those that may lack a customer or product are shuffled.
    absent = lines.select(F.col("sls_cust_id").alias("_id")).distinct().join(
        earlier.unionByName(new), F.col("_id") == F.col("customer_id"), "left_anti")
    unsold = lines.select(F.col("sls_prd_key").alias("_pk")).distinct().join(
        known_products, F.col("_pk").eqNullSafe(F.col("_number")), "left_anti")
    lines = mark_possible_matches(lines, {"sls_cust_id": absent, "sls_prd_key": unsold}, "_doubtful")
    looked_up = lookup_join(
        lookup_join(lines.where("_doubtful"), absent.withColumn("_absent", F.lit(True)), "sls_cust_id", "_id",
                    hot=hot_customers),
        unsold.withColumn("_unsold", F.lit(True)), "sls_prd_key", "_pk", null_safe=True, hot=hot_products)
    looked_up = looked_up.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        never = F.col("sls_cust_id").isNull() | F.col("_unsold").isNotNull()
        write(looked_up.where(never).select(*_LINE.names), "apart")
        write(looked_up.where(~never & F.col("_absent").isNotNull()).select(*_LINE.names), "held")
        released = stored(spark, out, "held", before=batch_id).join(
            new, F.col("sls_cust_id") == F.col("customer_id"), "left_semi")
        ready = looked_up.where(~never & F.col("_absent").isNull()).select(*_LINE.names)
        write(lines.where("not _doubtful").select(*_LINE.names).unionByName(ready).unionByName(released), "admitted")
    finally:
        looked_up.unpersist()


def stored(spark: SparkSession, out: str, table: str, before: int | None = None) -> DataFrame:
    """What the stream has stored in a table, or only what batches ``before`` one have."""
    schema = _CUSTOMER if table == "customers" else _LINE
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(
        join_path(out, table))
    return (rows if before is None else rows.where(F.col("batch_id") < before)).select(*schema.names)


def still_waiting(spark: SparkSession, out: str) -> DataFrame:
    """Held lines whose customer has not arrived yet."""
    customers = stored(spark, out, "customers")
    return stored(spark, out, "held").join(customers, F.col("sls_cust_id") == F.col("customer_id"), "left_anti")


def stream_waiting_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All admitted lines once both raw tables have been streamed."""
    wh = batch_queries.new_warehouse(spark, "stream-waiting")
    products = batch_queries.built_warehouse(spark, raw_dir).read("silver", "crm_prd_info")
    out = wh.path("silver", "waiting_sales")
    run_waiting_sales_stream(spark, join_path(raw_dir, f"{{{SALES}.parquet}}"),
                             join_path(raw_dir, f"{{{CUSTOMERS}.parquet}}"), products, out,
                             wh.path("_streams", "waiting_sales"))
    return stored(spark, out, "admitted").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))
