"""Toxicity scores of whole documents from a bidirectional recurrent network.

A word enters the network as evidence from labelled documents: how much more
often the word itself, and the character triples in it, occur in toxic ones.
During training, a document's own label is left out of its words' evidence.
The network reads overlapping windows of words, and a document has
the score of its highest window. Training uses each document's highest window
too, chosen anew between rounds, since only part of a toxic document is toxic.

The model is fitted on the driver, on at most ``max_training_documents``
labelled documents; scoring runs over all documents as one pass without a
shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .gru import AttentiveGRU
from .memory import hold, let_go
from .shipping import share_code
from .token_counts import slices

WINDOW, STRIDE, FEATURES = 64, 48, 4
_LEAST_DOCUMENTS = 3
_PRIOR_DOCUMENTS = 4
_MEMO_WORDS = 150_000
_WINDOWS_AT_ONCE = 1024
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def is_held_out(id_col: str | Column) -> Column:
    """True for the quarter of ids that no model may learn labels from."""
    ids = F.coalesce(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string"), F.lit(""))
    return F.crc32(ids.cast("binary")) % 4 == 2


def _triples(word: str) -> set[str]:
    padded = f"<{word}>"
    return {padded[i:i + 3] for i in range(len(padded) - 2)}


class Evidence:
    """Features of words from the documents that hold them, toxic and not."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.share = min(max(float(np.mean(labels)), 0.01), 0.99) if len(labels) else 0.1
        counts: dict[str, list[int]] = {}
        triples: dict[str, list[int]] = {}
        for text, label in zip(texts, labels.astype(int).tolist(), strict=True):
            words = {_EDGES.sub("", w) for w in text.lower().split()}
            for w in words:
                counts.setdefault(w, [0, 0])[label] += 1
            for t in set().union(*map(_triples, words)) if words else ():
                triples.setdefault(t, [0, 0])[label] += 1
        # What very few documents hold may be their own copies, and says little about others.
        self.words = {w: tuple(c) for w, c in counts.items() if sum(c) >= _LEAST_DOCUMENTS}
        self.triples = {t: tuple(c) for t, c in triples.items() if sum(c) >= _LEAST_DOCUMENTS}

    def log_odds(self, counts: dict[str, tuple[int, int]], own_label: int | None) -> dict[str, float]:
        """Toxic against clean documents, shrunk towards the corpus; 0 where nothing is known.

        ``own_label`` is that of the document read, if it was counted.
        """
        if not counts:
            return {}
        n = np.array(list(counts.values()), np.float64)
        if own_label is not None:
            n[:, own_label] = np.maximum(n[:, own_label] - 1, 0)
        odds = (n[:, 1] + _PRIOR_DOCUMENTS * self.share) / (n[:, 0] + _PRIOR_DOCUMENTS * (1 - self.share))
        return dict(zip(counts, (np.log(odds) - np.log(self.share / (1 - self.share))).tolist(), strict=True))


class WordTable:
    """Row numbers and features of the words met so far in one process.

    A word's features are its own evidence, the highest and mean evidence of
    its character triples, and a constant. Row 0 is padding.
    """

    def __init__(self, evidence: Evidence, own_label: int | None = None):
        self.word_odds = evidence.log_odds(evidence.words, own_label)
        self.triple_odds = evidence.log_odds(evidence.triples, own_label)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1 << 14, FEATURES), np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if new:
            first = len(self.rows) + 1
            while first + len(new) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first:first + len(new)] = [self._features(w) for w in new]
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(self.rows.__getitem__, words), np.int32, len(words))

    def _features(self, word: str) -> tuple[float, ...]:
        w = word if word.isalnum() else _EDGES.sub("", word)
        odds = [self.triple_odds.get(t, 0.0) for t in _triples(w)]
        return self.word_odds.get(w, 0.0), max(odds, default=0.0), sum(odds) / max(len(odds), 1), 1.0


def _word_table(model: "ToxicityModel") -> WordTable:
    """This process's table for a model, kept from task to task."""
    return hold(model.key, lambda: WordTable(model.evidence))


def windows(rows: np.ndarray) -> np.ndarray:
    """All overlapping windows of a document's word rows, padded with 0; at least one."""
    n = max(1, -(-(len(rows) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int32)
    padded[:len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class ToxicityModel:
    """Word evidence and the network fitted on it."""

    def __init__(self, texts: list[str], labels: np.ndarray, rounds: int = 3, steps: int = 120):
        self.key = str(uuid.uuid4())
        self.evidence = Evidence(texts, labels)
        self.network = AttentiveGRU(FEATURES)
        self.constant = None if len(set(labels.tolist())) == 2 else float(labels.mean()) if len(labels) else 0.0
        if self.constant is not None:
            return
        tables = [WordTable(self.evidence, own) for own in (0, 1)]
        doc_windows = [windows(tables[int(y)].look_up(t.lower().split())) for t, y in zip(texts, labels, strict=True)]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in doc_windows])
        rows = np.concatenate(doc_windows)
        own = labels[owner].astype(bool)

        def features(at: np.ndarray) -> np.ndarray:
            out = np.empty((len(at), WINDOW, FEATURES), np.float32)
            for label, table in enumerate(tables):
                of = own[at] == label
                out[of] = table.table[rows[at[of]]]
            return out

        height = np.concatenate([features(a)[..., 0].max(axis=1) for a in _chunks(len(rows))])
        for left in range(rounds - 1, -1, -1):
            order = np.lexsort((-height, owner))
            top = order[np.unique(owner[order], return_index=True)[1]]
            self.network.fit(features(top), rows[top] > 0, labels.astype(np.float32), steps)
            if left:
                height = np.concatenate([self.network.score(features(a), rows[a] > 0) for a in _chunks(len(rows))])

    def score(self, texts: list[str], table: WordTable) -> np.ndarray:
        """The highest window's score of each text; an empty text is one empty window."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        if len(table.rows) > _MEMO_WORDS:
            table.clear()
        found = [windows(table.look_up(t.lower().split())) for t in texts]
        rows = np.concatenate(found)
        scores = np.concatenate([self.network.score(table.table[rows[a]], rows[a] > 0) for a in _chunks(len(rows))])
        starts = np.cumsum([0, *[len(f) for f in found[:-1]]])
        return np.maximum.reduceat(scores, starts).astype(np.float64)


def _chunks(n: int) -> list[np.ndarray]:
    return [np.arange(i, min(n, i + _WINDOWS_AT_ONCE)) for i in range(0, n, _WINDOWS_AT_ONCE)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_training_documents: int = 4000) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents outside the held-out quarter.

    The sample takes labels in the order of a hash of their id. Rows whose text
    or label is NULL are not used; with no labelled rows, or labels of one kind,
    the model gives every text the same score.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col))
    chosen = (usable.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_training_documents))
    rows = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("_id"))  # at most max_training_documents rows
            .groupBy("_id", "_label").agg(F.min("text").alias("_text")).orderBy("_id").collect())
    return ToxicityModel([r["_text"] for r in rows], np.array([int(r["_label"] > 0) for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    A NULL text is scored as an empty one. Ids take no part in the score; they
    may be NULL or repeat. Other columns are not read.
    """
    return _scored(docs.select(id_col, text_col), model, text_col).select(
        F.col("row")[id_col].alias(id_col), is_held_out(F.col("row")[id_col]).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return _scored(docs, model, text_col).where(F.col("score") < threshold).select("row.*")


def _scored(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(shared.value)
        for batch in batches:
            scores = [shared.value.score(part, table) for part in slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([*scores, np.empty(0)]))], ["row", "score"])
        del table
        let_go()  # later stages reuse this process

    return rows.mapInArrow(score, schema)
