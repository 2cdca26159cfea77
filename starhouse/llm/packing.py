"""Packing documents into training sequences of a fixed capacity.

Harmonic packing: a piece of length L belongs to the class of sequences that
hold ``capacity // L`` pieces, and a sequence of a class takes exactly that
many pieces of one length. A document is cut so that the classes fill well:
full sequences first, then powers of two down to ``smallest_cut``, which
fill their sequences without a gap, then a tail shorter than that, whose
class leaves fewer than ``smallest_cut`` places free.

Each task fills its own sequences, so no rows are shuffled. It holds back only
the pieces of open sequences, one per class, a number that depends on the
capacity and not on the data. When its rows end, those pieces are laid end to
end, cut where a sequence is full, and the last stretch is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .memory import let_go
from .shipping import share_code
from .token_counts import slices
from .tokenizer import encoder, read_definition

_SEQUENCE_BITS = 33
_ROWS_OUT = 2_000


def cut_lengths(n: int, capacity: int, smallest_cut: int) -> list[int]:
    """Lengths of the pieces that a document of ``n`` tokens is cut into, in order."""
    out = [capacity] * (n // capacity)
    rest, size = n % capacity, capacity
    while size > smallest_cut:
        size //= 2
        if rest >= size:
            out.append(size)
            rest -= size
    return out + [rest] * (rest > 0)


class SequenceFiller:
    """Sequences of one task. A piece is (document id, start, ids, tokens of its document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Rows of the sequence that this piece completes, else none."""
        pieces = self.open.setdefault(length, [])
        pieces.append(piece)
        return self._close(self.open.pop(length)) if len(pieces) == self.capacity // length else []

    def finish(self) -> Iterator[tuple]:
        """Rows of the pieces still held back, laid end to end and cut at sequence ends."""
        left = [p for length in sorted(self.open, reverse=True) for p in self.open[length]]
        self.open = {}
        total, room, pieces = sum(len(p[2]) // 4 for p in left), 0, []
        for doc, start, ids, tokens in left:
            while ids:
                if not room:
                    yield from self._close(pieces)
                    pieces = []
                    room = min(self.capacity, 1 << (total.bit_length() - 1))
                    total -= room
                take = min(room, len(ids) // 4)
                pieces.append((doc, start, ids[:4 * take], tokens))
                room, start, ids = room - take, start + take, ids[4 * take:]
        yield from self._close(pieces)

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc, start, ids, tokens in pieces:
            rows.append((doc, start, len(ids) // 4, ids, tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += bool(pieces)
        return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    smallest_cut: int = 64,
) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's tokens are those of its text (NULL: empty) and then
    ``end_id``; each of them lies in exactly one piece, ``start`` tokens into
    the document and ``offset`` tokens into the sequence. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit numbers. Sequences are shorter
    than ``capacity`` (a power of two) by fewer than ``smallest_cut`` tokens, or
    have a power of two as length. Repeated rows are packed as often as they
    occur; other columns are not read.
    """
    if capacity & (capacity - 1) or smallest_cut & (smallest_cut - 1) or smallest_cut > capacity:
        raise ValueError("capacity and smallest_cut must be powers of two, the latter no larger")
    share_code(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition.value)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << _SEQUENCE_BITS)
        out: list[tuple] = []
        arrow = None
        for batch in batches:
            arrow = pa.schema([("id", batch.schema.field(0).type), ("start", pa.int64()),
                               ("length", pa.int64()), ("ids", pa.binary()),
                               ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                               ("offset", pa.int64())])
            ids_of_rows = iter(batch.column(0).to_pylist())
            for part in slices(batch.column(1)):
                for ids in enc.encode_batch(part):
                    doc, start, ids = next(ids_of_rows), 0, ids + end
                    tokens = len(ids) // 4
                    for length in cut_lengths(tokens, capacity, smallest_cut):
                        piece = (doc, start, ids[4 * start:4 * (start + length)], tokens)
                        out += filler.add(piece, length)
                        start += length
                    if len(out) >= _ROWS_OUT:
                        yield _batch(out, arrow)
                        out = []
        out += filler.finish()
        if out:
            yield _batch(out, arrow)
        del enc
        let_go()  # later stages reuse this process

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
        schema=schema)
