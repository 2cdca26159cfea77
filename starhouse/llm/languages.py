"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams that both hold, for
all lengths up to ``MAX_GRAM`` together, over the geometric mean of the numbers
that each holds. Texts are compared with landmark texts only (Nyström's
method), and kernel ridge regression gives one score for each language against
all others. A batch of texts is scored by two matrix products.

The model is fitted on the driver, on a bounded number of texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import share_code
from .token_counts import slices
from .toxicity import is_held_out

MAX_GRAM, BUCKETS = 4, 1 << 14
_PIECE_CHARS = 1 << 18
_TEXTS_AT_ONCE = 256
_RANKED_APART = 64
UNKNOWN = "und"


def gram_presence(texts: list[str]) -> np.ndarray:
    """Per text, a row that marks the hashed n-grams it holds, scaled to length 1."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)
        for start in range(0, len(codes), _PIECE_CHARS):
            part = codes[start:start + _PIECE_CHARS + MAX_GRAM - 1]
            h = np.zeros(len(part), np.uint32)
            for n in range(1, min(MAX_GRAM, len(part)) + 1):
                h = (h[:len(part) - n + 1] ^ part[n - 1:]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
                row[h % BUCKETS] = 1
    norm = np.sqrt(out.sum(axis=1, keepdims=True))
    return np.divide(out, norm, out=out, where=norm > 0)


class LanguageModel:
    """Ridge regression on the kernel with the landmarks."""

    def __init__(self, texts: list[str], languages: list[str], landmarks_per_language: int = 40,
                 ridge: float = 1e-3):
        self.languages = sorted(set(languages))
        if not texts:
            return
        of = np.array([self.languages.index(x) for x in languages])
        grams = np.concatenate([gram_presence(texts[i:i + _TEXTS_AT_ONCE])
                                for i in range(0, len(texts), _TEXTS_AT_ONCE)])
        chosen = np.concatenate([np.flatnonzero(of == k)[:landmarks_per_language]
                                 for k in range(len(self.languages))])
        self.landmarks = np.ascontiguousarray(grams[chosen].T)
        values, vectors = np.linalg.eigh(self.landmarks.T.astype(np.float64) @ self.landmarks)
        keep = values > 1e-6 * values.max()
        to_features = vectors[:, keep] / np.sqrt(values[keep])
        x = (grams @ self.landmarks) @ to_features
        y = np.where(of[:, None] == np.arange(len(self.languages)), 1.0, 0.0)
        weight = (1 / np.bincount(of))[of][:, None] * len(of) / len(self.languages)
        solved = np.linalg.solve(x.T @ (weight * x) + ridge * len(of) * np.eye(x.shape[1]), x.T @ (weight * y))
        self.weights = (to_features @ solved).astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        names, scores = [], []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts[i:i + _TEXTS_AT_ONCE]
            known = np.array([bool(self.languages) and any(map(str.isalpha, t)) for t in part])
            if not self.languages:
                names += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                continue
            found = (gram_presence(part) @ self.landmarks) @ self.weights
            best = found.argmax(axis=1)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, found.max(axis=1).clip(0, 1), 0.0))
        return names, np.concatenate([*scores, np.empty(0)])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  language_col: str = "lang", texts_per_language: int = 500) -> LanguageModel:
    """Fit on at most ``texts_per_language`` documents of each language outside the held-out quarter.

    They are the first in the order of a hash of their id. Rows without text,
    language or id are not used. Each language is ranked in ``_RANKED_APART`` parts
    first, so that what the tasks hold of it does not meet in one place.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.col(language_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = Window.partitionBy("_lang").orderBy("_hash", "_id")
    order_in_part = Window.partitionBy("_lang", F.pmod("_hash", F.lit(_RANKED_APART))).orderBy("_hash", "_id")
    ids = (rows.where(F.col("id").isNotNull() & ~is_held_out("id"))
           .select(F.col("lang").alias("_lang"), F.col("id").alias("_id"), F.xxhash64("id").alias("_hash"))
           .withColumn("_rank", F.row_number().over(order_in_part)).where(F.col("_rank") <= texts_per_language)
           .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= texts_per_language)
           .select("_lang", "_id").distinct())
    sample = (rows.join(F.broadcast(ids), (F.col("id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
              .groupBy("_lang", "_id").agg(F.min("text").alias("_text")).orderBy("_lang", "_id").collect())
    return LanguageModel([r["_text"] for r in sample], [r["_lang"] for r in sample])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``held_out``, ``lang_pred`` and ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model saw no language. Only the text takes part in a prediction.
    """
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[str] = []
            scores = [np.empty(0)]
            for part in slices(batch.column(1)):
                found = shared.value.predict(part)
                names += found[0]
                scores.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores))], schema.names)

    return rows.mapInArrow(predict, schema).select(
        F.col("id").alias(id_col), is_held_out("id").alias("held_out"), "lang_pred", "score")
