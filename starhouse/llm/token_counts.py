"""Token counts of whole documents, whatever their length.

Texts up to ``chunk_chars`` are encoded at once. A longer text is encoded as
overlapping chunks with character offsets. Two neighbouring chunks are joined
at a boundary that both encodings share inside their overlap and that is
proven stable: between a visible character and white space, or between an
unaccented letter or digit and punctuation, where tokenizers that pre-split text
always break and forget what came before. If the overlap has no such boundary,
it is widened, up to the whole text, so the ids always equal those of the text
encoded in one go. Later chunks keep the widened overlap and grow with it, so a
text without any boundary is encoded a few times at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import share_code
from .tokenizer import WHITE, encoder, read_definition

_SLICE_CHARS = 2_000_000


def encode_in_chunks(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> np.ndarray:
    """Ids of ``text``, spliced from encodings of overlapping chunks."""
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    done: list[np.ndarray] = []
    start, end, overlap = 0, min(chunk_chars, len(text)), overlap_chars
    ids, ends = _with_ends(tokenizer, text, start, end)
    while end < len(text):
        while True:
            next_start = max(start, end - overlap)
            next_end = min(len(text), end + max(chunk_chars, 2 * overlap))
            next_ids, next_ends = _with_ends(tokenizer, text, next_start, next_end)
            if next_start == start:  # the new chunk covers the old one whole
                ids, ends = next_ids, next_ends
                break
            shared = np.intersect1d(ends, next_ends)
            cut = next((p for p in shared[::-1].tolist() if next_start < p < end and _is_stable(text, p, added)), None)
            if cut is not None:
                done.append(ids[:np.searchsorted(ends, cut, "right")])
                k = np.searchsorted(next_ends, cut, "right")
                ids, ends, next_start = next_ids[k:], next_ends[k:], cut
                break
            overlap *= 2
        start, end = next_start, next_end
    return np.concatenate([*done, ids])


def _is_stable(text: str, at: int, added: list[str]) -> bool:
    """Whether tokenizers always break before this character, whatever the text."""
    before, after = text[at - 1], text[at]
    if before not in WHITE and after in WHITE:
        return True
    if not (before.isascii() and before.isalnum() and "!" <= after <= "~" and not after.isalnum()):
        return False
    return not any(t in text[max(at - len(t) + 1, 0):at + len(t) - 1] for t in added)


def _with_ends(tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    e = tokenizer.encode(text[start:end], add_special_tokens=False)
    return np.array(e.ids, np.uint32), np.array([b for _, b in e.offsets], np.int64) + start


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_tokens: int = 1024,
    chunk_chars: int = 1 << 16,
    overlap_chars: int = 512,
) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``over_limit`` says whether the text has more than ``context_tokens``
    tokens. A NULL text counts as empty (0 bytes, 0 tokens). Ids may be NULL or
    repeat: every row is counted by itself. Other columns are not read.
    """
    share_code(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition.value)
        for batch in batches:
            texts = batch.column(1)
            counts: list[int] = []
            for part in slices(texts):
                short = [t for t in part if len(t) <= chunk_chars]
                lengths = iter([len(x) // 4 for x in enc.encode_batch(short)])
                counts += [next(lengths) if len(t) <= chunk_chars else
                           len(encode_in_chunks(enc.tokenizer, t, chunk_chars, overlap_chars))
                           for t in part]
            n = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), n,
                 pc.greater(n, context_tokens)], ["id", "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, as lists of about ``_SLICE_CHARS`` characters, to bound memory."""
    part: list[str] = []
    size = 0
    for t in texts:
        t = t.as_py()
        part.append(t)
        size += len(t)
        if size >= _SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part
