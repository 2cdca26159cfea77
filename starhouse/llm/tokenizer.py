"""Whole-text token ids from a tokenizer file, encoding each distinct piece once.

A tokenizer that pre-splits text at white space and punctuation never lets a
token run from a visible character into the white space after it, nor from an
unaccented letter or digit into the punctuation after it, and what it makes of
the text from there on does not depend on what came before. A text can
therefore be cut at such places, and equal pieces of many texts need encoding
only once.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .memory import hold
from .pieces import ASCII_ALNUM, ASCII_PUNCTUATION, ASCII_WHITE, VISIBLE, cut_between, gather

# The characters that the tokenizers' patterns count as white space (\s).
WHITE = frozenset(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Spark runs one task per core, so a task's tokenizer uses one thread.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

# Where tokenizers that pre-split text always break: between these kinds of characters.
PLACES = [(VISIBLE, ASCII_WHITE), (ASCII_ALNUM, ASCII_PUNCTUATION)]
_MEMO_BYTES = 32 << 20
_ENTRY_BYTES = 150  # what Python adds to a remembered piece and its ids
_BATCH_PIECES = 256


def read_definition(path: str) -> str:
    """The tokenizer file's content, read where the job is planned."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(definition: str) -> "TextEncoder":
    """This process's encoder for a tokenizer definition; built once, then reused."""
    return hold(hashlib.sha256(definition.encode()).hexdigest(), lambda: TextEncoder(definition))


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    Special tokens are not added; their strings inside a text are treated as
    the tokenizer does by default, or as plain text with ``plain_specials``.
    Encoded pieces are remembered up to about ``_MEMO_BYTES``; then only those of
    the latest texts are kept, the frequent ones among them.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The memo below replaces the model's own, slower cache.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.tokenizer.encode_special_tokens = plain_specials
        added = [] if plain_specials else self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [t.content for t in added]
        parting = [t.content for t in added if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.special = max(parting, key=len, default=None)
        self.memo: dict[bytes, bytes] = {}
        self.memo_bytes = 0

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        ids, ends = self.encode(texts)
        data, bounds = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *bounds[:-1]], bounds, strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.specials)]
        kept = texts if not whole else ["" if any(s in t for s in self.specials) else t for t in texts]
        pieces, ends = cut_between(pa.array(kept, pa.string()), PLACES)
        coded = pieces.dictionary_encode()
        ids, stops = gather(*self.encode_pieces(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        ends = np.concatenate([[0], stops])[ends]
        if not whole:
            return ids, ends
        parts = np.split(ids, ends[:-1])
        for i in whole:
            parts[i] = self._encode_whole(texts[i])
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, cut at ``PLACES``, in a row, and where each one's ids end."""
        new = [p for p in pieces if p not in self.memo]
        found = dict(zip(new, self._encode_pieces([p.decode() for p in new]), strict=True))
        known = [found[p] if p in found else self.memo[p] for p in pieces]
        self.memo.update(found)
        self.memo_bytes += _size(found)
        if self.memo_bytes > _MEMO_BYTES:  # go on with the pieces of these texts
            self.memo = dict(zip(pieces, known, strict=True))
            self.memo_bytes = _size(self.memo)
        ends = np.cumsum(np.fromiter(map(len, known), np.int64, len(known))) // 4
        return np.frombuffer(b"".join(known), "<u4"), ends

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.

        Pieces that start with white space and end with a visible character go
        through one call as one text; the others are parted by a special token.
        """
        flowing = [i for i, p in enumerate(pieces) if p[0].isspace() and not p[-1].isspace()]
        others = sorted(set(range(len(pieces))).difference(flowing))
        out: list[bytes] = [b""] * len(pieces)
        for i in range(0, len(flowing), _BATCH_PIECES):
            group = flowing[i:i + _BATCH_PIECES]
            e = self.tokenizer.encode("".join([pieces[k] for k in group]), add_special_tokens=False)
            ends = np.cumsum([len(pieces[k]) for k in group])
            token_ends = np.array(e.offsets, np.int64).reshape(-1, 2)[:, 1]
            self._deal(e.ids, np.searchsorted(token_ends, ends, "right"), group, out, 0)
        if self.special is None:
            for k in others:
                out[k] = np.array(self.tokenizer.encode(pieces[k], add_special_tokens=False).ids, "<u4").tobytes()
            return out
        mark = self.tokenizer.token_to_id(self.special)
        for i in range(0, len(others), _BATCH_PIECES):
            group = others[i:i + _BATCH_PIECES]
            e = self.tokenizer.encode(self.special.join([pieces[k] for k in group]), add_special_tokens=False)
            marks = np.flatnonzero(np.array(e.ids) == mark)
            self._deal(e.ids, np.append(marks, len(e.ids)), group, out, 1)
        return out

    @staticmethod
    def _deal(ids: list[int], ends: np.ndarray, group: list[int], out: list[bytes], gap: int) -> None:
        """Give each piece of a group its ids, which end at ``ends``, ``gap`` ids apart."""
        data, start = np.array(ids, "<u4").tobytes(), 0
        for k, end in zip(group, ends.tolist(), strict=True):
            out[k] = data[4 * start:4 * end]
            start = end + gap


def _size(memo: dict[bytes, bytes]) -> int:
    return sum(map(len, memo)) + sum(map(len, memo.values())) + _ENTRY_BYTES * len(memo)
