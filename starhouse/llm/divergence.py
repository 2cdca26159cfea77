"""How far the sources of each language differ in the words they use.

Every source of a language, and the language as a whole, gives each kept term a
probability p in billionths, smoothed by one occurrence. The divergence of one
distribution from another sums ``f = floor((p - q)^2 / q)`` over all terms, in
whole numbers.

Comparing two sources term by term would touch every term for every pair.
Instead, each source stores one bitset of terms per number of occurrences. The
AND of a bitset of one source and one of another has as many bits as there are
terms with this pair of counts, and all of them share one f. Terms that a source
lacks are never listed: their share follows from the sizes of the bitsets, as
the complement. With f0 for two absent counts, a pair's sum is ::

    V f0 + sum_c |A_c| (f(c,0) - f0) + sum_d |B_d| (f(0,d) - f0)
         + sum_cd |A_c & B_d| (f(c,d) - f(c,0) - f(0,d) + f0)

Bitsets are cut into blocks of 64 terms, so tasks share a language's terms, and
sources into tiles of ``SOURCES_PER_TILE``, so a row of blocks is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .pieces import words_of
from .shipping import share_code

# Terms are runs of ASCII letters and of all other characters from U+0080 on.
_TERM_BYTES = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

SHARDS = 64
SOURCES_PER_TILE = 256
_CELLS_AT_ONCE = 1 << 21
_COUNTS = "lang string, source string, term string, n long, docs long"
_JOINT = "lang string, source_no int, other_no int, value long"


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                min_docs: int = 3) -> DataFrame:
    """Occurrences of each language's terms in each of its sources.

    ``lang``, ``source``, ``term``, ``n``, ``total`` (occurrences in the
    language). Only terms in ``min_docs`` or more rows of their language are
    kept. Every source has one more row with a NULL term, also if it has no
    words. NULL texts, languages and sources count as empty; only A to Z are
    lower-cased. Other columns are not read.
    """
    share_code(docs.sparkSession)
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(*batch.columns)

    by_term = Window.partitionBy("lang", "term")
    # Dealt by language and term alone, the sums per source and per language need one shuffle.
    return (rows.mapInArrow(count, _COUNTS).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumns({"total": F.sum("n").over(by_term), "in_docs": F.sum("docs").over(by_term)})
            .where((F.col("in_docs") >= min_docs) | F.col("term").isNull())
            .select("lang", "source", "term", "n", "total"))


def _count_batch(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    if not len(texts):
        return
    groups, group_of = np.unique(np.stack([
        langs.dictionary_encode().indices.to_numpy(), sources.dictionary_encode().indices.to_numpy()]),
        axis=1, return_inverse=True)
    group_of = group_of.reshape(-1).astype(np.int64)
    names = [a.dictionary_encode().dictionary for a in (langs, sources)]
    words, text_of = words_of(texts, _TERM_BYTES, _LOWER)
    coded = words.dictionary_encode()
    n_terms = max(len(coded.dictionary), 1)
    in_text, n = np.unique(text_of * n_terms + coded.indices.to_numpy(), return_counts=True)
    cells, at = np.unique(group_of[in_text // n_terms] * n_terms + in_text % n_terms, return_inverse=True)
    total = np.bincount(at, n, len(cells)).astype(np.int64)
    group = np.concatenate([cells // n_terms, np.arange(groups.shape[1])])
    terms = pa.concat_arrays([
        coded.dictionary.take(pa.array(cells % n_terms)).cast(pa.string()), pa.nulls(groups.shape[1], pa.string())])
    none = np.zeros(groups.shape[1], np.int64)
    yield pa.RecordBatch.from_arrays(
        [names[0].take(pa.array(groups[0][group])), names[1].take(pa.array(groups[1][group])), terms,
         pa.array(np.concatenate([total, none])),
         pa.array(np.concatenate([np.bincount(at, minlength=len(cells)), none]))],
        ["lang", "source", "term", "n", "docs"])


def source_divergence(counts: DataFrame, top_terms: int = 200) -> DataFrame:
    """Sources ranked by divergence, and each source's telling terms.

    ``counts`` is what ``count_terms`` returns, stored: it is read several
    times. Rows have ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``. Part ``pair`` ranks all other sources of the language by the
    source's divergence from them; part ``term`` ranks up to ``top_terms`` terms
    that are likelier in the source than in its language by their share of that
    divergence. Larger values come first, equal ones by item in UTF-8 order. A
    language without kept terms has only zeros.
    """
    share_code(counts.sparkSession)
    cells = counts.where(F.col("term").isNotNull())
    terms = cells.select("lang", "term", "total").distinct()
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_n"))
    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
              .join(languages, "lang", "left").na.fill(0, ["n_terms", "lang_n"])
              .withColumn("source_no", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
              .withColumn("p0", F.when(F.col("n_terms") > 0, _billionths(F.lit(0), "source_n")).otherwise(1)))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(cells, terms, groups).withColumn("rank", F.row_number().over(ranked))
    telling = (cells.join(groups, ["lang", "source"])
               .withColumns({"p": _billionths(F.col("n"), "source_n"), "q": _billionths(F.col("total"), "lang_n")})
               .where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _f("p", "q").alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
    return pairs.unionByName(telling)


def _billionths(n: Column, all_col: str) -> Column:
    """Smoothed probability of a term with ``n`` occurrences, exact for any count."""
    over = (F.col(all_col) + F.col("n_terms")).cast("decimal(20,0)")
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(10 ** 9), over)


def _f(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _pairs(cells: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source from every other one of its language."""
    shard = F.pmod(F.xxhash64("term"), F.lit(SHARDS))
    place = F.row_number().over(Window.partitionBy("lang", "shard").orderBy(F.desc("total"), "term")) - 1
    places = (terms.withColumn("shard", shard).withColumn("place", place)
              .select("lang", "term", "shard", F.expr("place div 64").alias("block"),
                      F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64).alias("bit")))
    bitsets = (cells.join(places, ["lang", "term"])
               .groupBy("lang", "shard", "block", "source", "n").agg(F.bit_or("bit").alias("bits"))
               .join(groups.select("lang", "source", "source_no", "source_n", "n_terms", "p0"), ["lang", "source"])
               .withColumn("p", _billionths(F.col("n"), "source_n")))
    tiles = (bitsets.groupBy("lang", "shard", "block", F.expr(f"source_no div {SOURCES_PER_TILE}").alias("tile"))
             .agg(F.collect_list("source_no").alias("source_no"), F.collect_list("p").alias("p"),
                  F.collect_list("p0").alias("p0"), F.collect_list("bits").alias("bits")))
    lists = ("source_no", "p", "p0", "bits")
    joint = (tiles.select("lang", "shard", "block", *lists)
             .join(tiles.select("lang", "shard", "block", *(F.col(c).alias(f"other_{c}") for c in lists)),
                   ["lang", "shard", "block"])
             .select("lang", *lists, *(f"other_{c}" for c in lists)).mapInArrow(_joint_cells, _JOINT))

    side = groups.select("lang", "source_no", "p0")
    other = groups.select("lang", F.col("source_no").alias("other_no"), F.col("p0").alias("other_p0"))
    levels = (bitsets.groupBy("lang", "source_no", "p0", "p")
              .agg(F.sum(F.bit_count("bits")).alias("size")))
    absent = levels.join(other, "lang").where("source_no <> other_no")
    one_lacks = absent.select("lang", "source_no", "other_no", (
        F.col("size") * (_f("p", "other_p0") - _f("p0", "other_p0"))).alias("value"))
    other_lacks = absent.select("lang", F.col("other_no").alias("source_no"), F.col("source_no").alias("other_no"), (
        F.col("size") * (_f("other_p0", "p") - _f("other_p0", "p0"))).alias("value"))
    both_lack = (side.join(groups.select("lang", F.col("source_no").alias("other_no"),
                                         F.col("p0").alias("other_p0"), "n_terms"), "lang")
                 .where("source_no <> other_no")
                 .select("lang", "source_no", "other_no", (F.col("n_terms") * _f("p0", "other_p0")).alias("value")))
    names = groups.select("lang", "source_no", "source")
    # Parts of a sum may be large and of either sign, so they are added as decimals.
    return (joint.unionByName(one_lacks).unionByName(other_lacks).unionByName(both_lack)
            .groupBy("lang", "source_no", "other_no")
            .agg(F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value"))
            .join(names, ["lang", "source_no"])
            .join(names.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item")),
                  ["lang", "other_no"])
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _joint_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, the sum over terms that both have, less what the complements count for them."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        one, other = ([_flat(batch.column(k)) for k in range(s, s + 4)] for s in (1, 5))
        sizes = [np.diff(side[0][1]) for side in (one, other)]
        for row in range(len(langs)):
            (a0, a1), (b0, b1) = (side[0][1][row:row + 2] for side in (one, other))
            step = max(_CELLS_AT_ONCE // max(int(sizes[1][row]), 1), 1)
            for a in range(a0, a1, step):
                yield _sum_cells(langs[row], [v[0][a:min(a + step, a1)] for v in one],
                                 [v[0][b0:b1] for v in other])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy(), offsets


def _sum_cells(lang: str, one: list[np.ndarray], other: list[np.ndarray]) -> pa.RecordBatch:
    (s, p, p0, bits), (t, q, q0, other_bits) = one, other
    i, j = np.nonzero(bits[:, None] & other_bits[None, :])
    keep = s[i] != t[j]
    i, j = i[keep], j[keep]
    shared = np.bitwise_count((bits[i] & other_bits[j]).view(np.uint64)).astype(np.int64)

    def f(a, b):
        return (a - b) * (a - b) // b

    value = shared * (f(p[i], q[j]) - f(p[i], q0[j]) - f(p0[i], q[j]) + f(p0[i], q0[j]))
    pairs, at = np.unique(s[i].astype(np.int64) << 32 | t[j], return_inverse=True)
    sums = np.zeros(len(pairs), np.int64)
    np.add.at(sums, at, value)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(pairs), pa.string()), pa.array((pairs >> 32).astype(np.int32)),
         pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(sums)],
        ["lang", "source_no", "other_no", "value"])
