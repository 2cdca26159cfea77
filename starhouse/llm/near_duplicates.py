"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes the set of its word shingles and a MinHash signature.
   Equal texts count as one text from here on.
2. Bands of the signature name buckets. Texts that share a bucket are
   candidates. Buckets with the same members are looked at once.
3. Candidates' signatures are compared batch by batch. After each batch, a pair
   is given up once its similarity reaches the threshold with a probability
   under ``miss_probability``, given the matches so far.
4. Survivors form small groups. Inside each group, the full shingle sets are
   compared exactly.
5. Exact links form components; a text's copies follow it.

A large bucket or group is dealt in blocks, and pairs of blocks are compared in
tasks of their own. A block pair returns only enough links to connect what it
found connected, so no step makes a row for each pair of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators.components import connected_components
from .mixing import WORD
from .shipping import share_code
from .token_counts import slices

HASHES, BAND_ROWS, BATCH = 128, 4, 16
_KEY_BYTES, _HASH_BYTES = 16, 2
_BUCKET_BLOCK = 512
_SHINGLES_PER_BLOCK = 1 << 17
_COLUMNS_AT_ONCE = 4096

_seeds = np.random.default_rng(20240229)
_FACTORS = (_seeds.integers(0, 1 << 32, HASHES, np.uint64) | 1).astype(np.uint32)[:, None]
_OFFSETS = _seeds.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)[:, None]
_MIX = _seeds.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words has its whole sequence as its one shingle; one without words, none.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), len(tokens))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(h) - words + 1
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = (out ^ h[i:i + n]) * _MIX[i]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value under each of ``HASHES`` hash functions."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(low, (x[i:i + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=low)
    return (low ^ (low >> np.uint32(16))).astype("<u2")


def least_matches(threshold: float, miss_probability: float) -> np.ndarray:
    """Per number of compared hashes (a multiple of ``BATCH``), the matches a pair needs to stay.

    With a uniform prior, similarity after m matches in n hashes follows a
    Beta(m + 1, n - m + 1) distribution, integrated here on a fine grid.
    """
    s = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        p = np.exp(log - log.max(axis=1, keepdims=True))
        reach = p[:, s >= threshold].sum(axis=1) / p.sum(axis=1)
        out.append(int(np.argmax(reach >= miss_probability)))
    return np.array(out)


def surviving_pairs(left: np.ndarray, right: np.ndarray | None, least: np.ndarray):
    """Index pairs of signatures that no batch ruled out (``right`` None: pairs within ``left``)."""
    if right is None:
        right = left
        i, j = np.triu_indices(len(left), 1)
    else:
        i, j = (x.ravel() for x in np.indices((len(left), len(right))))
    matches = np.zeros(len(i), np.int16)
    for k, need in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[i, part] == right[j, part]).sum(axis=1, dtype=np.int16)
        stay = matches >= need
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int):
    """Index pairs of sets with 100 * intersection >= percent * union, counted exactly."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[keep := shared[column]]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    n, split = int(shared.sum()), len(left) if right is not None else 0
    common = np.zeros((len(left), len(sets) - split), np.float32)
    for start in range(0, n, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, n - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[:len(left)] @ has[split:].T
    common = common.astype(np.int64)
    union = sizes[:len(left), None] + sizes[None, split:] - common
    i, j = np.nonzero(100 * common >= percent * union)
    return (i, j) if right is not None else (i[i < j], j[i < j])


def connecting_links(keys: list[bytes], i: np.ndarray, j: np.ndarray) -> list[tuple[bytes, bytes]]:
    """A link from each node of a local component to the component's smallest key."""
    if not len(i):
        return []
    rank = np.argsort(np.argsort(np.array(keys, object), kind="stable"), kind="stable")
    name, at = rank.copy(), np.concatenate([i, j])
    to = np.concatenate([j, i])
    while True:
        new = name.copy()
        np.minimum.at(new, at, name[to])
        if (new == name).all():
            break
        name = new
    by_rank = np.argsort(rank)
    return [(keys[k], keys[by_rank[name[k]]]) for k in np.flatnonzero(name != rank).tolist()]


def _links(blocks: DataFrame, compare) -> DataFrame:
    """Compare the members of each block, and of each two blocks of one group."""
    one = blocks.select("members", F.lit(None).cast(blocks.schema["members"].dataType).alias("others"))
    many = blocks.where("blocks > 1").select("part", "block", "members")
    other = many.select("part", F.col("block").alias("other"), F.col("members").alias("others"))
    two = many.join(other, "part").where("block < other").select("members", "others")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[bytes, bytes]] = []
            for members, others in zip(batch.column(0), batch.column(1), strict=True):
                found += compare(members.as_py(), others.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    return one.unionByName(two).mapInArrow(links, "a binary, b binary")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id``, ``kept``, ``group_key``.

    Texts are linked when they share at least ``percent`` % of their distinct
    shingles. ``component_id`` is the smallest id reachable by links;
    ``kept`` marks the rows that have it, and ``group_key`` names the component.
    A text without words, or NULL, is linked with nothing: its row is its own
    component and its ``group_key`` is NULL. Ids may repeat or be NULL: texts,
    not ids, are compared; NULL is the smallest id only where no other exists.
    """
    return _labelled(docs, id_col, text_col, words, percent, miss_probability).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "group_key")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 75,
                       miss_probability: float = 1e-4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component is kept.

    The one with the smallest id stays; of rows that share id and component,
    one. Documents without words, or with NULL text, all stay.
    """
    found = _labelled(docs, id_col, text_col, words, percent, miss_probability)
    chosen = (found.where(F.col("group_key").isNotNull() & F.col("id").eqNullSafe(F.col("component_id")))
              .groupBy("group_key").agg(F.min("node").alias("node"), F.first("id").alias("id"))
              .select(F.struct("node", "id").alias("chosen")))
    has_words = F.coalesce(F.col(text_col).rlike(WORD), F.lit(False))
    # Text and id as one key: the join's shuffle then serves the removal of repeats too.
    key = F.struct(F.unhex(F.md5(text_col)).alias("node"), F.col(id_col).alias("id")).alias("key")
    kept = (docs.where(has_words).select(F.struct("*").alias("row"), key)
            .join(chosen, F.col("key") == F.col("chosen"), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))
    return kept.unionByName(docs.where(~has_words))


def _labelled(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int,
              miss_probability: float) -> DataFrame:
    """Per input row: ``id``, ``node`` (the text's key), ``n_shingles``, ``component_id``, ``group_key``."""
    share_code(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("node"),
                       F.col(text_col).alias("text"))
    sketched = _sketched(rows, words, id_type).checkpoint()
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"))
    groups = connected_components(_candidates(nodes, percent / 100, miss_probability))
    exact = connected_components(_verified(rows, nodes, groups, words, percent))

    named = nodes.join(exact, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("group_key"))
    lowest = named.groupBy("group_key").agg(F.min("id").alias("component_id"))
    named = named.select("node", "group_key").join(lowest, "group_key")
    with_words = F.col("n_shingles") > 0
    return (sketched.drop("signature").join(named, "node", "left")
            .withColumn("component_id", F.when(with_words, F.col("component_id")).otherwise(F.col("id")))
            .select("id", "node", "n_shingles", "component_id", "group_key"))


def _sketched(rows: DataFrame, words: int, id_type: T.DataType) -> DataFrame:
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("node", T.BinaryType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("signature", T.BinaryType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures = [], []
            for part in slices(batch.column(2).fill_null("")):
                for text in part:
                    s = shingles(text, words)
                    sizes.append(len(s))
                    signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(signatures, pa.binary())], schema.names)

    return rows.mapInArrow(sketch, schema)


def _candidates(nodes: DataFrame, threshold: float, miss_probability: float) -> DataFrame:
    """Links that keep every surviving candidate pair in one component."""
    width = BAND_ROWS * _HASH_BYTES
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + width * b, width))
                      for b in range(HASHES // BAND_ROWS)])
    keys = nodes.select("node", F.explode(bands).alias("part"))
    buckets = (keys.groupBy("part")
               .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("n > 1").groupBy("n", "members").agg(F.min("part").alias("part")))
    member = F.concat("node", "signature").alias("member")
    blocks = (keys.join(buckets.select("part", "n"), "part")
              .join(nodes.select("node", member), "node")
              .withColumn("blocks", F.ceil(F.col("n") / _BUCKET_BLOCK))
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .groupBy("part", "block", "blocks").agg(F.collect_list("member").alias("members")))
    least = least_matches(threshold, miss_probability)

    def unpacked(members: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        data = np.frombuffer(b"".join([m[_KEY_BYTES:] for m in members]), "<u2")
        return [m[:_KEY_BYTES] for m in members], data.reshape(len(members), HASHES)

    def compare(members: list[bytes], others: list[bytes] | None) -> list[tuple[bytes, bytes]]:
        keys_of, left = unpacked(members)
        if others is None:
            return connecting_links(keys_of, *surviving_pairs(left, None, least))
        more, right = unpacked(others)
        i, j = surviving_pairs(left, right, least)
        return connecting_links(keys_of + more, i, j + len(left))

    return _links(blocks, compare)


def _verified(rows: DataFrame, nodes: DataFrame, groups: DataFrame, words: int,
              percent: int) -> DataFrame:
    """Links between texts of one group whose full shingle sets are similar enough."""
    members = groups.select("node", F.col("component").alias("part")).join(
        nodes.select("node", F.col("id").alias("_id"), "n_shingles"), "node")
    sizes = members.groupBy("part").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / _SHINGLES_PER_BLOCK),
                   F.ceil(F.count(F.lit(1)) / _BUCKET_BLOCK)).alias("blocks"))
    placed = members.join(sizes, "part").select(
        "node", "_id", "part", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    # One row of each text: the one with its smallest id.
    texts = rows.join(placed, "node").where(F.col("id").eqNullSafe(F.col("_id"))).select(
        "part", "blocks", "block", "node", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [node + shingles(text, words).tobytes() for node, text in zip(
                batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.binary())],
                ["part", "blocks", "block", "member"])

    sets = texts.mapInArrow(hashed, "part binary, blocks bigint, block bigint, member binary")
    blocks = sets.groupBy("part", "block", "blocks").agg(F.collect_set("member").alias("members"))

    def compare(members: list[bytes], others: list[bytes] | None) -> list[tuple[bytes, bytes]]:
        more = others or []
        keys_of = [m[:_KEY_BYTES] for m in members + more]
        left, right = ([np.frombuffer(m, "<u8", offset=_KEY_BYTES) for m in x] for x in (members, more))
        i, j = linked_pairs(left, right if others is not None else None, percent)
        return connecting_links(keys_of, i, j + (len(left) if others is not None else 0))

    return _links(blocks, compare)
