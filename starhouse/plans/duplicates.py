"""People registered under several customer ids, found despite typing errors.

Comparing all customers with each other would not end, and neither would listing
all pairs among the thousands who share a common name. So the work is done on
distinct names: a first or last name's neighbours are those at most one edit
away, found through the text that is left when one character is taken out. Customers
of one name pair are then linked through the smallest id of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components


def similar_names(names: DataFrame) -> DataFrame:
    """``(name, other)`` for all names of column ``name`` at most one edit apart, itself included.

    Two such names are equal after taking one character out of one or both, so
    only names that share such a rest, or a whole name, are compared.
    """
    names = names.select("name").distinct()
    rests = names.select("name", F.explode(F.expr(
        "concat(array(xxhash64(name)), transform(sequence(1, length(name)), "
        "i -> xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1)))))")).alias("rest"))
    return (rests.join(rests.withColumnRenamed("name", "other"), "rest").select("name", "other").distinct()
            .where(F.levenshtein("name", "other", 1) >= 0))


def similar_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of first and last name that are alike in both, each pair with itself included.

    ``pairs`` has ``first``, ``last``, ``pair_id`` and ``undated``. The result names
    no names: two alike pairs go by their ids, and are listed once, not both ways.
    """
    firsts, lasts = (similar_names(pairs.select(F.col(c).alias("name"))).toDF(c, f"other_{c}") for c in ("first", "last"))
    return (pairs.join(firsts, "first").join(lasts, "last")
            .where("struct(first, last) <= struct(other_first, other_last)")
            .select("pair_id", "undated", "other_first", "other_last")
            .join(pairs.toDF("other_first", "other_last", "other_id", "other_undated"), ["other_first", "other_last"])
            .select("pair_id", "undated", "other_id", "other_undated"))


def duplicate_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per customer id that is linked to another one, with its group.

    Two ids are linked if their first and last names are at most one edit apart in
    lower case and they have a birth date in common, or one of them has none.
    Links carry over within a group, which is named after its smallest id. NULL
    and blank names match nothing.
    """
    people = customers.select(
        F.col("cst_id").alias("id"), "cst_key", F.lower("cst_firstname").alias("first"),
        F.lower("cst_lastname").alias("last")).where("trim(first) <> '' and trim(last) <> ''")
    born = (demographics.where("bdate is not null").select(F.col("cid").alias("cst_key"), "bdate").distinct())
    people = people.join(born, "cst_key", "left").select("id", "first", "last", "bdate").checkpoint()

    pairs = people.groupBy("first", "last").agg(
        F.min("id").alias("pair_id"), F.bool_or(F.col("bdate").isNull()).alias("undated"))
    dated = people.where("bdate is not null").groupBy("first", "last", "bdate").agg(F.min("id").alias("date_id"))
    near = similar_pairs(pairs).checkpoint()

    # An id without a birth date is linked to everyone of its own and of similar names.
    through_undated = near.where("undated or other_undated")
    all_linked = through_undated.select(F.explode(F.array("pair_id", "other_id")).alias("pair_id")).distinct()
    births = dated.join(pairs, ["first", "last"]).select("pair_id", "bdate", "date_id")
    edges = [
        through_undated.select("pair_id", "other_id"),
        people.join(pairs.join(all_linked, "pair_id"), ["first", "last"]).select("id", "pair_id"),
        people.join(dated, ["first", "last", "bdate"]).select("id", "date_id"),
        near.join(births, "pair_id").join(
            births.toDF("other_id", "bdate", "other_date_id"), ["other_id", "bdate"]).select("date_id", "other_date_id"),
    ]
    links = edges[0].toDF("a", "b")
    for more in edges[1:]:
        links = links.unionByName(more.toDF("a", "b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    names = customers.select(F.col("cst_id").alias("node"), F.col("cst_firstname").alias("first_name"),
                             F.col("cst_lastname").alias("last_name"))
    return groups.join(sizes, "component").join(names, "node").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size", "first_name",
        "last_name")
