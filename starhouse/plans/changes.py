"""Comparison of two stored warehouses, table by table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import hot_keys, lookup_join, mark_possible_matches
from ..sources.warehouse import Warehouse
from .loads import GOLD, GOLD_TABLES, SILVER, run_concurrently
from .silver import SILVER_BUILDS

TABLES = [(SILVER, t) for t in SILVER_BUILDS] + [(GOLD, t) for t in GOLD_TABLES[:3]]
# The key of each dimension, and the id that it stands for.
_NATURAL = {"dim_customers": ("customer_key", "customer_id"), "dim_products": ("product_key", "product_number")}
# Columns by which a table is cut into parts; tables not named here are one part.
_PARTS = {"crm_sales_details": ("sls_order_dt",), "fact_sales": ("order_date", "_moved")}


def comparable_rows(warehouse: Warehouse, layer: str, table: str) -> DataFrame:
    """A table without load times and surrogate keys; sales have the ids those stand for."""
    rows = warehouse.read(layer, table).drop("dwh_create_date", "sale_key")
    if table == "fact_sales":
        hot = hot_keys(rows, [key for key, _ in _NATURAL.values()])
        for (dimension, (key, natural)), hot_values in zip(_NATURAL.items(), hot):
            rows = lookup_join(rows, warehouse.read(GOLD, dimension).select(key, natural), key, key, hot=hot_values)
    return rows.drop("customer_key", "product_key")


def _known_to_one(before: Warehouse, after: Warehouse) -> dict[str, DataFrame]:
    """The customer ids and product numbers that only one of two warehouses has."""
    found = {}
    for dimension, (_, natural) in _NATURAL.items():
        old, new = (wh.read(GOLD, dimension).select(natural) for wh in (before, after))
        found[natural] = old.join(new, natural, "left_anti").unionByName(new.join(old, natural, "left_anti"))
    return found


def without_equal_parts(before: DataFrame, after: DataFrame, by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Two tables without the parts in which both hold the same rows.

    The rows with the same values in ``by`` are a part. Parts are compared by
    their number of rows and the sum of the rows' 128-bit digests, which takes a shuffle
    of one row per part and task. Parts should be few: their list goes to every task.
    """
    part, values = F.xxhash64(F.lit(0), *by), before.columns
    # Hashes pass over NULLs, so they also take in which values are NULL.
    content = [*values, *(F.col(c).isNull() for c in values)]

    def digests(rows: DataFrame, sign: int) -> DataFrame:
        hashes = rows.select(part.alias("_part"), *(F.xxhash64(F.lit(n), *content).alias(f"_h{n}") for n in (1, 2)))
        halves = [h for n in (1, 2) for h in (F.shiftright(f"_h{n}", 32), F.col(f"_h{n}").bitwiseAND(0xFFFFFFFF))]
        return hashes.select("_part", *((v * sign).alias(f"_s{i}") for i, v in enumerate([F.lit(1), *halves])))

    sums = [f"_s{i}" for i in range(5)]
    totals = digests(before, 1).unionByName(digests(after, -1)).groupBy("_part").agg(
        *(F.try_sum(c).alias(c) for c in sums))
    equal = reduce(Column.__and__, (F.col(c).eqNullSafe(0) for c in sums))
    differing = F.broadcast(totals.where(~equal).select("_part"))
    return tuple(rows.withColumn("_part", part).join(differing, "_part", "left_semi").select(*values)
                 for rows in (before, after))


def row_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row of two tables, with its copies in each: ``copies_before`` and ``copies_after``."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = before.select("*", one.alias("_before"), none.alias("_after")).unionByName(
        after.select("*", none.alias("_before"), one.alias("_after")))
    return both.groupBy(*before.columns).agg(
        F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))


def warehouse_changes(spark: SparkSession, before: Warehouse, after: Warehouse, changes: Warehouse) -> DataFrame:
    """Per table: rows before and after, and how many were unchanged, removed and added.

    Rows are equal if all their values are, NULLs included; of repeated rows,
    each copy counts. The rows that differ are stored in ``changes`` under the
    same layer and table name, with their copies in both warehouses. Only the
    parts of a table that differ, for sales the days, are compared row by row.
    """
    def compare(layer: str, table: str) -> tuple:
        counted, m, n = Observation(f"changes of {layer}.{table}"), F.col("copies_before"), F.col("copies_after")
        sums = {"removed": F.greatest(m - n, F.lit(0)), "added": F.greatest(n - m, F.lit(0))}
        pair = [comparable_rows(wh, layer, table) for wh in (before, after)]
        if table == "fact_sales":
            # Sales of a customer that one warehouse lacks can be of any day; apart, they leave the other days equal.
            moved = _known_to_one(before, after)
            pair = [mark_possible_matches(rows, moved, "_moved") for rows in pair]
        copies = row_copies(*(rows.drop("_moved") for rows in without_equal_parts(*pair, _PARTS.get(table, ()))))
        changes.write(copies.observe(counted, *(F.sum(v).alias(k) for k, v in sums.items())).where(m != n),
                      layer, table)
        removed, added = (counted.get[k] or 0 for k in sums)
        rows_before, rows_after = (wh.read(layer, table).count() for wh in (before, after))
        return layer, table, rows_before, rows_after, rows_before - removed, removed, added

    rows = run_concurrently({t: (lambda t=t: compare(*t)) for t in TABLES})
    return spark.createDataFrame(
        list(rows.values()), "layer string, table_name string, rows_before bigint, rows_after bigint, "
        "unchanged bigint, removed bigint, added bigint")
