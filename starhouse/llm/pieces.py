"""Cutting the texts of an Arrow column into pieces without a loop over characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def byte_set(chars: str) -> np.ndarray:
    """Which of the 256 bytes are among these ASCII characters."""
    out = np.zeros(256, bool)
    out[list(chars.encode("ascii"))] = True
    return out


ASCII_WHITE = byte_set("\t\n\v\f\r ")
_VISIBLE_ASCII = [chr(c) for c in range(0x21, 0x7F)]
ASCII_ALNUM = byte_set("".join(c for c in _VISIBLE_ASCII if c.isalnum()))
ASCII_PUNCTUATION = byte_set("".join(c for c in _VISIBLE_ASCII if not c.isalnum()))
# The last bytes of visible characters. Those from 0x80 on count only in two-byte
# characters from U+00C0 on (see ``cut_between``), none of which is white space.
VISIBLE = ASCII_ALNUM | ASCII_PUNCTUATION | (np.arange(256) >= 0x80)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without NULLs, and where each text begins and ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return chars[bounds[0]:bounds[-1]], bounds - bounds[0]


def cut_between(texts: pa.Array, places: list[tuple[np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in a row, and how many pieces there are up to each text's end.

    A text is cut wherever a byte of the first set stands before one of the
    second, for any of ``places``; a byte from 0x80 on must end a character from
    U+00C0 to U+07FF. The pieces of a text join to the text; an empty text has
    none.
    """
    chars, bounds = text_bytes(texts)
    starts = np.zeros(len(chars) + 1, bool)
    for before, after in places:
        starts[1:-1] |= before[chars[:-1]] & after[chars[1:]]
    late = np.flatnonzero(starts[1:-1] & (chars[:-1] >= 0x80)) + 1
    lead = chars[late - 2]
    starts[late[(lead < 0xC3) | (lead > 0xDF)]] = False
    return _pieces(chars, bounds, starts)


def words_of(texts: pa.Array, word_bytes: np.ndarray, written_as: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All longest runs of ``word_bytes`` in a row, and the number of the text that each is in.

    ``written_as`` gives the byte that each byte is replaced by.
    """
    chars, bounds = text_bytes(texts)
    inside = word_bytes[chars]
    starts = np.zeros(len(chars) + 1, bool)
    starts[1:-1] = inside[1:] != inside[:-1]
    runs, ends = _pieces(written_as[chars], bounds, starts)
    begin = np.frombuffer(runs.buffers()[1], np.int32)[:len(runs)]
    words = np.flatnonzero(inside[begin])
    return runs.take(pa.array(words)), np.searchsorted(ends, words, "right")


def _pieces(chars: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    starts[bounds] = True
    at = np.flatnonzero(starts).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(chars)])
    return pieces, np.searchsorted(at, bounds[1:])


def gather(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists picked by row number out of lists laid end to end, again end to end, with their ends."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lengths = (ends - starts)[rows]
    stops = np.cumsum(lengths)
    at = np.repeat(starts[rows] - stops + lengths, lengths)
    at += np.arange(len(at))
    return values[at], stops
