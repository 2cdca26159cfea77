"""Structured Streaming loads of incoming sales lines.

Three jobs read raw sales lines as a file stream (new Parquet files
appearing under a folder, or a single file) and keep stored outputs up to
date:

- ``run_silver_sales_stream``: cleans each line exactly as the batch silver
  build does and appends it to stored silver sales. The file sink's commit
  log plus the checkpoint make a restart resume without losing or
  repeating lines.
- ``run_fact_sales_stream``: keys lines against dimensions stored before the
  stream starts, appending fact rows and quarantining unkeyed lines. Each
  micro-batch writes into folders named after its batch id with
  ``overwrite``, so a batch replayed after a failure replaces its own
  output instead of adding to it.
- ``run_monthly_revenue_stream``: keeps monthly revenue current. The
  aggregation state holds one row per calendar month; no watermark is set,
  so late lines with old dates still count in their own month. Each
  micro-batch stores the complete, updated table.

The ``(spark, raw_dir)`` functions at the end run a job over the raw sales
table until all available input is processed and return what it stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import join_path
from ..functions.dates import month_start
from ..plans import gold
from ..plans import queries as batch_queries
from ..plans.loads import stored_key_maps
from ..plans.silver import silver_sales
from ..sources.schemas import BRONZE
from ..sources.warehouse import Warehouse

SALES = "crm_sales_details"
# Row keys of one micro-batch stay below this power of two (8,192 partitions),
# so the batch id above it keeps keys of different batches apart.
_BATCH_SHIFT = 46


def read_sales_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines as a stream of Parquet files arriving in folder ``source``.

    ``source`` may be a glob pattern, which may also match a single file.
    """
    reader = spark.readStream.schema(BRONZE[SALES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_done(query) -> None:
    """Wait for a query that ends by itself and raise its error, if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_silver_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Append cleaned lines from ``source`` to the Parquet folder ``sink``."""
    cleaned = silver_sales(read_sales_stream(spark, source, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(sink)
    if available_now:
        run_until_done(query)
    return query


def run_fact_sales_stream(spark: SparkSession, source: str, dims: Warehouse, out: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Key streamed lines against stored dimensions; fact rows and quarantine to ``out``."""
    cmap, pmap = stored_key_maps(dims)
    cleaned = silver_sales(read_sales_stream(spark, source, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("dwh_create_date").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hot = gold.sales_hot_keys(batch)
            fact = gold.fact_rows(gold.resolve_with_maps(batch, cmap, pmap, hot=hot)).withColumn(
                "sale_key", F.col("sale_key") + (batch_id << _BATCH_SHIFT))
            fact.write.mode("overwrite").parquet(
                join_path(out, "fact", f"batch_id={batch_id}"))
            gold.unknown_key_lines(batch, cmap, pmap, hot=hot).write.mode("overwrite").parquet(
                join_path(out, "rejected", f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = (cleaned.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_until_done(query)
    return query


def run_monthly_revenue_stream(spark: SparkSession, source: str, dims: Warehouse, out: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Keep ``out`` holding revenue per month of dated, keyed lines."""
    cmap, pmap = stored_key_maps(dims)
    cleaned = silver_sales(read_sales_stream(spark, source, max_files_per_trigger))
    # Adaptive execution is off for aggregating streams, so hot keys are spread
    # by what the source holds when the stream starts.
    hot = gold.sales_hot_keys(silver_sales(spark.read.schema(BRONZE[SALES]).parquet(source)))
    keyed = gold.resolve_with_maps(cleaned, cmap, pmap, hot=hot).where(
        "customer_key is not null and product_key is not null")
    totals = (
        keyed.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(F.sum(F.col("sls_sales").cast("long")).alias("sales"))
    )

    def store(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_until_done(query)
    return query


# ---- (spark, raw_dir) entry points ---------------------------------------------------


def _raw_source(raw_dir: str) -> str:
    """The raw sales table, a file or a folder of files, as a pattern that a stream accepts."""
    return join_path(raw_dir, f"{{{SALES}.parquet}}")


def stream_silver_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = batch_queries.new_warehouse(spark, "stream-silver")
    sink = wh.path("silver", SALES)
    run_silver_sales_stream(spark, _raw_source(raw_dir), sink, wh.path("_streams", "silver_sales"))
    return spark.read.parquet(sink).drop("dwh_create_date")


def stream_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    dims = batch_queries.built_warehouse(spark, raw_dir)
    wh = batch_queries.new_warehouse(spark, "stream-fact")
    out = wh.path("gold", "fact_stream")
    run_fact_sales_stream(spark, _raw_source(raw_dir), dims, out, wh.path("_streams", "fact"))
    return spark.read.parquet(join_path(out, "fact")).drop("batch_id", "sale_key",
                                                           "dwh_create_date")


def stream_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    dims = batch_queries.built_warehouse(spark, raw_dir)
    wh = batch_queries.new_warehouse(spark, "stream-monthly")
    out = wh.path("gold", "monthly_revenue")
    run_monthly_revenue_stream(spark, _raw_source(raw_dir), dims, out, wh.path("_streams", "monthly"))
    return spark.read.parquet(out).orderBy("month")

