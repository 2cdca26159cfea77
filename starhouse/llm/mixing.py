"""Mixing document sources to target weights, with an exact word budget for each source.

Every document gets a random-looking key from a hash of its id and text, which
orders its source. The order is cut where the running sum of words reaches the
source's budget; a budget above the source's size takes whole extra rounds
(epochs) first. No source is sorted in one task: keys fall into ``SLOTS``
ranges, the sums of the ranges tell in which one the cut lies, and only that
range's documents are summed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
_SOURCES_TO_BROADCAST = 10_000
_KEY_BITS, _SLOT_BITS = 53, 12


def count_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Add ``target``, the words to take, to a table ``(source, source_size)`` of all sources.

    Sources in code point order, NULL last, have the weights in turn and share
    the words of all sources. No target exceeds ``max_epochs`` times its
    source's size; what that leaves over goes to the others by weight. The
    windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    table = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    # From the source that reaches its cap first: the share per weight if all before it are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("share", (F.sum("source_size").over(all_rows) - before) / rest)
    full = F.col("share") * F.col("weight") > F.col("cap")
    share = F.max(F.when(~full, F.col("share"))).over(all_rows)
    return table.select("source", "source_size", F.when(full, F.col("cap").cast("double")).otherwise(
        F.least(share * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
) -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` added.

    ``size`` counts the text's words (NULL: 0), ``taken`` those that the mix
    takes, repeats included: whole rounds of the text and, in the document where
    the budget ends, a part of it. Columns of those names are replaced. Equal
    rows have equal keys and share what is left at the cut equally, so a source
    may end short by fewer words than the cut document has copies. NULL is a
    source like any other. Reruns give the same mix.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - _KEY_BITS)
    names = [c for c in docs.columns if c.lower() not in {"size", "source_size", "target", "taken"}]
    sized = docs.select(F.struct(*names).alias("row"), F.col(source_col).alias("source"),
                        count_words(text_col).alias("size"), key.alias("key"))
    slot = F.shiftright("key", _KEY_BITS - _SLOT_BITS).alias("slot")
    slots = sized.groupBy("source", slot).agg(F.sum("size").alias("words")).checkpoint()

    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs).withColumn(
        "extra", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")).checkpoint()

    budget = budgets.select(F.col("source").alias("of"), "extra")
    in_slot = _cut(slots.join(budget, F.col("source").eqNullSafe(F.col("of"))), "slot")
    near_cut = sized.select("source", "key", "size", slot).join(
        in_slot.select(F.col("source").alias("of"), F.col("slot").alias("at"), F.col("left").alias("extra")),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    by_key = near_cut.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"), F.first("extra").alias("extra"))
    cuts = _cut(by_key, "key").select(
        F.col("source").alias("of"), F.col("key").alias("cut"),
        F.floor(F.col("left") / F.col("copies")).alias("part"))

    plan = budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "cut", "part")
    if budgets.count() <= _SOURCES_TO_BROADCAST:
        plan = F.broadcast(plan)
    last = (F.when(F.col("key") < F.col("cut"), F.col("size"))
            .when(F.col("key") == F.col("cut"), F.col("part")).otherwise(0))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row.*", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))


def _cut(sums: DataFrame, order: str) -> DataFrame:
    """Per source, the row where the running sum of ``words`` passes ``extra``; ``left`` remains for it."""
    running = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
    return sums.withColumn("left", F.col("extra") - running).where(
        (F.col("left") >= 0) & (F.col("left") < F.col("words")))


def mixed_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix: one row for each time a text is taken.

    A text taken in part is cut after its last word taken. A text without words
    stays once. The columns that ``mix_sources`` added are dropped.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1)
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    times = F.concat(F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
                     F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    first_words = F.expr(
        f"regexp_extract(`{text_col}`, concat('^(?:[\\\\x20\\\\x09-\\\\x0D]*+[^\\\\x20\\\\x09-\\\\x0D]++){{', _part, '}}+'), 0)")
    return (mixed.withColumn("_part", F.explode(times))
            .withColumn(text_col, F.when(F.col("_part") > 0, first_words).otherwise(F.col(text_col)))
            .drop("_part", "size", "source_size", "target", "taken"))
