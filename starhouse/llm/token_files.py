"""Training corpora as binary files of token ids in transposed, compressed blocks.

File layout: blocks of ids one after another, then two tables in Arrow's stream
format, then their two lengths (unsigned 64-bit) and the mark ``TIDPLANE``. A
block holds up to ``BLOCK_IDS`` ids as planes: plane k has bits k*w to k*w+w-1
of every id (w is 8 for byte planes, 1 for bit planes). Neighbouring values
within a plane are alike, so each is compressed by itself with zstandard, and
planes that are all zero are left out. The first table lists the documents (id,
tokens), the second the blocks: position of their first id, byte offset, number
of ids, bits per plane and the compressed length of every plane. A reader can
thus fetch any range of ids by decoding only its blocks.

A corpus is a folder of such files and a Parquet table ``index`` that lists
them in order. Only files in that table count: what a lost task had written is
never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.config import join_path

from .shipping import share_code
from .token_counts import slices
from .tokenizer import encoder, read_definition

BLOCK_IDS = 1 << 16
_FILE_IDS = 1 << 26
_MARK = b"TIDPLANE"
_BATCH_BYTES = 16 << 20
_BLOCKS = pa.schema([("first", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64()),
                     ("plane_bits", pa.int8()), ("lengths", pa.list_(pa.int64()))])


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of a block of unsigned 32-bit ids, up to the last one that is not zero."""
    used = int(ids.max(initial=0)).bit_length()
    if plane_bits == 8:
        columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
        return [columns[:, k].tobytes() for k in range(-(-used // 8))]
    return [np.packbits(ids >> k & 1).tobytes() for k in range(used)]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids of a block, the inverse of ``to_planes``."""
    ids = np.zeros(n_ids, np.uint32)
    for k, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=n_ids)
        ids |= values.astype(np.uint32) << (k * plane_bits)
    return ids


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), path


class TokenFileWriter:
    """Writes one file; documents may be longer than a block."""

    def __init__(self, stream, id_type: pa.DataType, plane_bits: int, level: int):
        self.stream, self.id_type, self.plane_bits = stream, id_type, plane_bits
        self.packer = zstandard.ZstdCompressor(level=level)
        self.docs: list[tuple] = []
        self.blocks: list[tuple] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._write_block(ids[i:i + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(p) for p in to_planes(ids, self.plane_bits)]
        first = self.blocks[-1][0] + self.blocks[-1][2] if self.blocks else 0
        self.blocks.append((first, self.stream.tell(), len(ids), self.plane_bits, [len(p) for p in planes]))
        self.stream.write(b"".join(planes))

    def close(self) -> None:
        if self.n_waiting:
            self._write_block(np.concatenate(self.waiting))
        docs = pa.schema([("id", self.id_type), ("n_tokens", pa.int64())])
        tables = [_table_bytes(self.docs, docs), _table_bytes(self.blocks, _BLOCKS)]
        self.stream.write(b"".join(tables) + struct.pack("<QQ", *map(len, tables)) + _MARK)
        self.stream.close()


class TokenFile:
    """Reads one file: its documents, and any range of its ids."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.size()
        *lengths, mark = struct.unpack("<QQ8s", self._bytes(end - 24, 24))
        if mark != _MARK:
            raise ValueError("not a file of token ids, or one that was cut short")
        docs, blocks = lengths
        self.docs = pa.ipc.open_stream(self._bytes(end - 24 - blocks - docs, docs)).read_all()
        self.blocks = pa.ipc.open_stream(self._bytes(end - 24 - blocks, blocks)).read_all().to_pylist()
        self.unpacker = zstandard.ZstdDecompressor()

    def _bytes(self, at: int, n: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(n)

    def block(self, k: int) -> np.ndarray:
        """The ids of block ``k``."""
        b = self.blocks[k]
        data, planes, at = self._bytes(b["offset"], sum(b["lengths"])), [], 0
        for n in b["lengths"]:
            planes.append(self.unpacker.decompress(data[at:at + n]))
            at += n
        return from_planes(planes, b["n_ids"], b["plane_bits"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``, decoding only their blocks."""
        parts = [self.block(k)[max(start - b["first"], 0):stop - b["first"]]
                 for k, b in enumerate(self.blocks) if b["first"] < stop and start < b["first"] + b["n_ids"]]
        return np.concatenate([np.empty(0, np.uint32), *parts])

    def documents(self) -> Iterator[tuple]:
        """(id, position of its first id, ids) of every document, in order."""
        left, k, position = np.empty(0, np.uint32), 0, 0
        for doc_id, n in zip(self.docs["id"].to_pylist(), self.docs["n_tokens"].to_pylist(), strict=True):
            parts, have = [left], len(left)
            while have < n:
                parts.append(self.block(k))
                have += len(parts[-1])
                k += 1
            ids = np.concatenate(parts) if len(parts) > 1 else left
            yield doc_id, position, ids[:n]
            left, position = ids[n:], position + n


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    plane_bits: int = 8,
    level: int = 3,
) -> None:
    """Store the token ids of all documents under ``folder``, in ascending order of ``id_col``.

    A document's ids are those of its whole text (NULL: empty) and then
    ``end_id``. NULL ids come first, equal ids in order of their text; repeated
    rows are stored as often as they occur, and an empty table gives an empty
    corpus. Other columns are not read. ``folder`` must be new and on storage
    that all executors share. Each task holds one block and one text at a time.
    """
    share_code(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition.value)
        store, root = open_folder(folder)
        store.create_dir(root)
        part, n_files, writer, name = TaskContext.get().partitionId(), 0, None, ""

        def finish() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{
                "part": part, "file": n_files, "name": name, "n_docs": len(writer.docs), "n_ids": writer.n_ids}])

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1)):
                ids, ends = enc.encode(texts)
                start = 0
                for end in ends.tolist():
                    if writer is None:
                        name = f"{part:06}-{n_files:04}-{uuid.uuid4().hex}.tokens"
                        writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}"),
                                                 batch.schema.field(0).type, plane_bits, level)
                    writer.add(next(doc_ids), np.append(ids[start:end], np.uint32(end_id)))
                    start = end
                    if writer.n_ids >= _FILE_IDS:
                        yield finish()
                        writer, n_files = None, n_files + 1
        if writer is not None:
            yield finish()

    rows.mapInArrow(write, "part long, file long, name string, n_docs long, n_ids long").write.parquet(
        join_path(folder, "index"))


def read_token_files(spark: SparkSession, folder: str, id_type: T.DataType = T.LongType()) -> DataFrame:
    """The documents of a stored corpus: ``id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds
    little-endian unsigned 32-bit numbers. ``id_type`` is the type of the ids
    that were stored. Every file is read by one task, block by block.
    """
    share_code(spark)
    files = spark.read.parquet(join_path(folder, "index"))
    # One row per file: few enough for one task to add up.
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{root}/{name}") as stream:
                    file = TokenFile(stream)
                    out, size = [], 0
                    for doc_id, position, ids in file.documents():
                        out.append((doc_id, start + position, len(ids), ids.tobytes()))
                        size += 4 * len(ids)
                        if size >= _BATCH_BYTES:
                            yield _batch(out, file.docs.schema.field("id").type)
                            out, size = [], 0
                    if out:
                        yield _batch(out, file.docs.schema.field("id").type)

    return files.repartition(max(files.count(), 1)).mapInArrow(read, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
        ["id", "start", "n_tokens", "ids"])


def _table_bytes(rows: list[tuple], schema: pa.Schema) -> bytes:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    table = pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
