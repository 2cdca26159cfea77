"""Lookup joins that survive hot keys.

Sales lines are looked up in key maps and dimensions that hold one row per
key. A plain shuffle join sends every line of a key to one task, so a
customer with a tenth of all lines (or the NULL key) becomes one straggler
task. ``lookup_join`` isolates such hot keys and salts them:

- ``hot_keys`` finds the keys that hold more lines than one shuffle partition
  should, from a sample of the probe side. There are at most as many as
  shuffle partitions, so they travel inside the plan as literals.
- Each hot key, NULL included, gets as many salts as its lines would fill
  partitions. A line's salt comes from a hash of the line, so a task that runs
  again gives each line the same salt; all other lines get salt 0.
- Lookup rows of hot keys are replicated once per salt (about one row per
  shuffle partition in all); the rest keep salt 0.
- The join runs on (key, salt), so a hot key is spread over several
  shuffle partitions while every line still meets its one lookup row.

The result is exact: every probe row appears once, matched or not. The
sample only decides which keys are salted, never which rows are kept.

``possible_matches`` finds the few probe rows worth looking up at all when most
match nothing, without shuffling the others.

``fanout_left_join`` covers the other direction, a left join whose right
side may hold one key many times (every match is an output row).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
_HASHES = 1 << 22


def hot_keys(df: DataFrame, keys: list[str], min_share: float | None = None,
             sample_fraction: float = 0.05, seed: int = 17) -> list[dict]:
    """For each column of ``keys``, its hot values and how many salts each needs.

    A value, NULL included, is hot if it holds at least ``min_share`` of a
    Bernoulli sample of ``df``; the default is an even share of one shuffle
    partition. Shares add up to 1, so at most ``1 / min_share`` values of a
    column qualify. One pass over the sample serves all columns.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = min_share or 1 / partitions
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("_c"), F.grouping_id().alias("_g"))
    total = counts.select(F.sum("_c")).scalar() / F.lit(len(keys))
    shares = counts.select(*keys, "_g", (F.col("_c") / total).alias("_share"))
    found: list[dict] = [{} for _ in keys]
    for row in shares.where(F.col("_share") >= min_share).collect():
        # The grouping id has a 0 bit for the one column that was grouped.
        column = next(i for i in range(len(keys)) if not row["_g"] >> (len(keys) - 1 - i) & 1)
        found[column][row[column]] = math.ceil(row["_share"] * partitions)
    return found


def _salts(c: str, hot: dict) -> Column:
    """How many salts the value of column ``c`` has."""
    values = {k: n for k, n in hot.items() if k is not None}
    salts = F.when(F.col(c).isNull(), F.lit(hot.get(None, 1)))
    if values:
        known = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
        salts = salts.when(F.col(c).isin(list(values)), F.try_element_at(known, F.col(c)))
    return salts.otherwise(F.lit(1))


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    probe_key: str,
    lookup_key: str,
    null_safe: bool = False,
    how: str = "left",
    hot: dict | None = None,
) -> DataFrame:
    """Join ``probe`` to ``lookup`` (unique on ``lookup_key``) with salted hot keys.

    ``how`` is ``left`` (keep unmatched probe rows) or ``inner``. The lookup
    key column is kept under its own name unless it shares the probe key's
    name, in which case only the probe key is kept. Other column names must
    not collide. With
    ``null_safe`` a NULL probe key matches a NULL lookup key; otherwise it
    matches nothing. ``hot`` maps hot values to their number of salts and
    defaults to what ``hot_keys`` finds.
    """
    if hot is None:
        hot = hot_keys(probe, [probe_key])[0]
    salted_probe = probe.withColumn(
        SALT, F.pmod(F.xxhash64(*probe.columns), _salts(probe_key, hot)).cast("int"))
    lk = "_lookup_key"
    salted_lookup = lookup.withColumnRenamed(lookup_key, lk).withColumn(
        "_lsalt", F.explode(F.sequence(F.lit(0), _salts(lk, hot) - 1)))

    key_match = (
        F.col(probe_key).eqNullSafe(F.col(lk)) if null_safe
        else F.col(probe_key) == F.col(lk)
    )
    cond = key_match & (F.col(SALT) == F.col("_lsalt"))
    joined = salted_probe.join(salted_lookup, cond, how).drop(SALT, "_lsalt")
    if lookup_key == probe_key:
        return joined.drop(lk)
    return joined.withColumnRenamed(lk, lookup_key)


def possible_matches(probe: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The rows that ``mark_possible_matches`` marks."""
    return mark_possible_matches(probe, keys, "_possible").where("_possible").drop("_possible")


def mark_possible_matches(probe: DataFrame, keys: dict[str, DataFrame], mark: str) -> DataFrame:
    """``probe`` with a column ``mark``: whether a row may hold one of the given keys, in any of the columns.

    ``keys`` has, for each column of ``probe``, a DataFrame of one column. Every row
    that holds such a key is marked, NULL equalling NULL, and few others are. The
    keys' hashes are marked in a bitmap of fixed size that every task gets, so
    ``probe`` is not shuffled. A ``probe`` column must have its keys' type.
    """
    found = F.lit(False)
    for n, (column, wanted) in enumerate(keys.items()):
        place = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(_HASHES))
        marks = (wanted.select(place.alias("_place"))
                 .groupBy(F.expr("_place div 64").alias(f"_word{n}"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(_place % 64))")).alias(f"_marks{n}")))
        place = F.pmod(F.xxhash64(column), F.lit(_HASHES))
        probe = probe.withColumn(f"_place{n}", place).join(
            F.broadcast(marks), F.expr(f"_place{n} div 64 = _word{n}"), "left")
        found = found | F.coalesce(F.getbit(f"_marks{n}", F.col(f"_place{n}") % 64) == 1, F.lit(False))
    return probe.withColumn(mark, found).drop(
        *(f"_{c}{n}" for n in range(len(keys)) for c in ("place", "word", "marks")))


def fanout_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     left_keys: DataFrame | None = None) -> DataFrame:
    """Plain-equality left join that stays splittable when ``right`` has a hot key.

    In ``left LEFT JOIN right`` the right side cannot be split by adaptive
    skew handling, so a right key holding a third of the rows (every match
    is an output row) would be produced by one task. Here the right side first
    gets one row of NULLs for every left key it lacks, NULL included; an
    inner join, which can be split on either side, then gives the same rows.

    ``left_keys`` may name a smaller DataFrame with the same values of
    ``left_key``, if ``left`` is costly to compute twice.
    """
    known = right.where(F.col(right_key).isNotNull()).withColumn("_rk", F.col(right_key))
    wanted = (left if left_keys is None else left_keys).select(F.col(left_key).alias("_lk")).distinct()
    held = known.select(F.col("_rk").alias("_held")).distinct()
    absent = wanted.join(held, F.col("_lk") == F.col("_held"), "left_anti").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields],
        F.col("_lk").alias("_rk"))
    return left.join(known.unionByName(absent), F.col(left_key).eqNullSafe(F.col("_rk")),
                     "inner").drop("_rk")
