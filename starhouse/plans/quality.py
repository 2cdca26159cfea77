"""Data-quality reports over the raw and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, measures, text
from ..sources.raw import read_raw

# Repair rules counted by the audit, in report order.
REPAIR_RULES = (
    "amount_recomputed", "price_derived", "quantity_missing", "order_date_nulled",
    "ship_date_nulled", "due_date_nulled",
)


def repaired_sales_audit(raw_sales: DataFrame) -> DataFrame:
    """How many raw sales lines each cleansing rule changed: (rule, lines, share_pct).

    One pass over the raw lines with the silver rules applied alongside;
    the per-rule counts are partial aggregates, so no row is shuffled.
    """
    amount = measures.repaired_amount("sls_quantity", "sls_price")
    flags = {
        "amount_recomputed": ~F.col("sls_sales").eqNullSafe(amount),
        "price_derived": F.col("sls_price").isNull() | (F.col("sls_price") <= 0),
        "quantity_missing": F.col("sls_quantity").isNull(),
        "order_date_nulled": F.col("sls_order_dt").isNotNull()
        & dates.parse_yyyymmdd("sls_order_dt").isNull(),
        "ship_date_nulled": F.col("sls_ship_dt").isNotNull()
        & dates.parse_yyyymmdd("sls_ship_dt").isNull(),
        "due_date_nulled": F.col("sls_due_dt").isNotNull()
        & dates.parse_yyyymmdd("sls_due_dt").isNull(),
    }
    counts = raw_sales.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(flags[r], 1)).alias(r) for r in REPAIR_RULES],
    )
    stacked = ", ".join(f"'{r}', {r}" for r in REPAIR_RULES)
    return counts.selectExpr("_all", f"stack({len(REPAIR_RULES)}, {stacked}) AS (rule, lines)") \
        .select("rule", F.col("lines").cast("long"),
                F.try_divide(F.col("lines") * F.lit(100.0), F.col("_all")).alias("share_pct"))


def product_version_history(products: DataFrame) -> DataFrame:
    """Per product number: versions, validity span and versioning anomalies.

    Reads silver product versions (all of them, not only current ones):
    number of versions, distinct category ids, first and last start date,
    open versions (no end date), versions with a NULL start, and inverted
    ranges (an end date before the start, from equal start dates).
    """
    return products.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("cat_id").alias("category_ids"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_versions"),
        F.count(F.when(F.col("prd_start_dt").isNull(), 1)).alias("null_starts"),
        F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1)).alias("inverted_ranges"),
    )




def customer_profile_conflicts(customers: DataFrame, demographics: DataFrame,
                               locations: DataFrame) -> DataFrame:
    """Customer numbers whose ERP rows disagree on birth date, gender or country.

    Each ERP table is first reduced to one row per customer number (row
    count and distinct values), then both are joined to the CRM customer
    numbers. Only numbers with more than one distinct birth date, gender or
    country are returned; NULL counts as a value.
    """
    def distinct_with_null(c):
        return (F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0)))

    d = demographics.groupBy(F.col("cid").alias("_d_cid")).agg(
        F.count(F.lit(1)).alias("demographic_rows"),
        distinct_with_null("bdate").alias("birthdates"),
        distinct_with_null("gen").alias("genders"),
    )
    loc = locations.groupBy(F.col("cid").alias("_l_cid")).agg(
        F.count(F.lit(1)).alias("location_rows"),
        distinct_with_null("cntry").alias("countries"),
    )
    numbers = customers.select(F.col("cst_key").alias("customer_number")).distinct()
    joined = (numbers.join(d, F.col("customer_number") == F.col("_d_cid"), "left")
              .join(loc, F.col("customer_number") == F.col("_l_cid"), "left"))
    out = joined.select(
        "customer_number",
        F.coalesce("demographic_rows", F.lit(0)).cast("long").alias("demographic_rows"),
        F.coalesce("birthdates", F.lit(0)).cast("long").alias("birthdates"),
        F.coalesce("genders", F.lit(0)).cast("long").alias("genders"),
        F.coalesce("location_rows", F.lit(0)).cast("long").alias("location_rows"),
        F.coalesce("countries", F.lit(0)).cast("long").alias("countries"),
    )
    return out.where((F.col("birthdates") > 1) | (F.col("genders") > 1)
                     | (F.col("countries") > 1))


def _with_latest_earlier(spark, raw_dir: str, block_rows: int) -> DataFrame:
    """Every raw sales line in file order with the latest earlier order date.

    File order is the file's path, then row position within the file (Parquet row
    index). The latest order date among all earlier lines is a prefix
    maximum, computed in blocks of ``block_rows`` positions: a window over
    each block's rows (at most ``block_rows`` per window partition), plus the
    running maximum of the per-block maxima (one row per block).
    """
    raw = read_raw(spark, raw_dir, "crm_sales_details").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("row_index"),
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        dates.parse_yyyymmdd("sls_order_dt").alias("order_date"),
    ).withColumn("_block", F.floor(F.col("row_index") / F.lit(block_rows)))
    block_max = raw.groupBy("_file", "_block").agg(F.max("order_date").alias("_bmax"))
    earlier_blocks = block_max.select(
        "_file", "_block",
        F.max("_bmax").over(Window.orderBy("_file", "_block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_before_block"),
    )
    in_block = Window.partitionBy("_file", "_block").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prior = raw.withColumn("_in_block", F.max("order_date").over(in_block)).join(
        earlier_blocks, ["_file", "_block"], "left")
    return with_prior.withColumn("latest_earlier_date",
                                 F.greatest("_before_block", "_in_block"))


def late_sales_lines(spark, raw_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Dated sales lines whose order date is older than that of a line stored before them.

    ``days_late`` is the gap between the latest earlier order date and the
    line's own order date.
    """
    lines = _with_latest_earlier(spark, raw_dir, block_rows)
    return lines.where(F.col("order_date") < F.col("latest_earlier_date")).select(
        "file_name", "row_index", "sls_ord_num", "sls_prd_key", "sls_cust_id", "order_date",
        "latest_earlier_date",
        F.datediff("latest_earlier_date", "order_date").alias("days_late"),
    )


def late_arrivals_by_month(spark, raw_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Per order month: dated lines, lines that arrived late, and how late.

    Sizes the reprocessing a month needs when late lines keep arriving.
    """
    lines = _with_latest_earlier(spark, raw_dir, block_rows).where(
        F.col("order_date").isNotNull())
    late = F.col("order_date") < F.col("latest_earlier_date")
    gap = F.when(late, F.datediff("latest_earlier_date", "order_date"))
    return lines.groupBy(dates.month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(gap).alias("max_days_late"),
        F.try_divide(F.sum(gap).cast("double"), F.count(gap).cast("double"))
        .alias("avg_days_late"),
    )


def raw_data_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the tables: rows, NULLs, blank, padded and distinct values, and range.

    Rows are counted per distinct value first, so a frequent value is one row for
    each task before the shuffle, and distinct counts are exact. Smallest and
    largest values compare as numbers, dates or text, by the column's type, and
    are given as text. Columns of an empty table have 0 rows.
    """
    kinds = {"string": "text", "date": "date"}
    facts = [(n, t, f.name, kinds.get(f.dataType.simpleString(), "number")) for n, (t, f) in enumerate(
        (t, f) for t, df in tables.items() for f in df.schema.fields)]
    columns = next(iter(tables.values())).sparkSession.createDataFrame(
        facts, "nth int, table_name string, column_name string, kind string")
    # Each distinct value is held in memory, so it carries its column's number, not its names.
    cells = [df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("nth"), F.col(c).cast("string").alias("value"))
        for n, of, c, _ in facts if of == t])).alias("cell")).select("cell.*")
        for t, df in tables.items()]
    per_value = (reduce(DataFrame.unionByName, cells).groupBy("nth", "value").agg(F.count(F.lit(1)).alias("n"))
                 .join(F.broadcast(columns.select("nth", "kind")), "nth"))

    value, kind, stripped = F.col("value"), F.col("kind"), text.strip("value")
    typed = {"text": value, "number": F.when(kind == "number", value).try_cast("bigint"),
             "date": F.when(kind == "date", value).try_cast("date")}

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def extreme(pick):
        of_kind = {k: pick(v).cast("string") for k, v in typed.items()}
        return F.when(F.first("kind") == "text", of_kind["text"]).when(
            F.first("kind") == "number", of_kind["number"]).otherwise(of_kind["date"])

    profile = per_value.groupBy("nth").agg(
        F.sum("n").alias("rows"), rows_where(value.isNull()).alias("nulls"),
        rows_where((kind == "text") & (stripped == "")).alias("blanks"),
        rows_where((kind == "text") & (stripped != "") & (stripped != value)).alias("padded"),
        F.count("value").alias("distinct_values"),
        extreme(F.min).alias("min_value"), extreme(F.max).alias("max_value"))
    return columns.drop("kind").join(profile, "nth", "left").drop("nth").fillna(
        0, ["rows", "nulls", "blanks", "padded", "distinct_values"])
