"""Tokens of one text by two tokenizers, grouped at the byte offsets where both end.

Both tokenizers break before a space that follows a visible character, so each
distinct word, with the spaces before it, is aligned once, and texts are put
together from aligned words.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from .pieces import VISIBLE, byte_set, cut_between, gather
from .tokenizer import TextEncoder

_SPACE_MARK = "▁"  # stands for a space in sentencepiece's pieces
_BEFORE_SPACES = [(VISIBLE, byte_set(" "))]


@dataclass
class AlignedTexts:
    """Counts per text, the digest of its groups, and its links, sorted by text and pair.

    A link's ``pairs`` value has the first tokenizer's id in its upper and the
    second one's in its lower 32 bits; ``weights`` counts its occurrences.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    texts: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray


class Aligner:
    """Aligns a byte-level BPE (``tokenizers``) with a sentencepiece model with byte fallback."""

    def __init__(self, definition: str, model: bytes):
        self.first = TextEncoder(definition, plain_specials=True)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        char_bytes = _byte_level_chars()
        vocabulary = self.first.tokenizer.get_vocab()
        spellings = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            spellings[k] = bytes(char_bytes.get(c, 0) for c in token)
        self.first_bytes = _laid_out(spellings)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        if any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces):
            raise ValueError("the second tokenizer has tokens that run over a space between words")
        self.second_bytes = _laid_out([
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else
            b"" if self.second.is_control(k) or self.second.is_unknown(k) else
            p.replace(_SPACE_MARK, " ").encode() for k, p in enumerate(pieces)])
        self.lone_space = self.second.encode("a ")[len(self.second.encode("a")):]

    def align(self, texts: list[str]) -> AlignedTexts:
        """Align texts, each with a space put before it.

        Empty texts, and those whose tokens do not spell them, have no tokens.
        """
        pieces, ends = cut_between(pa.array([" " + t if t else "" for t in texts], pa.string()), _BEFORE_SPACES)
        coded = pieces.dictionary_encode()
        words, word_of = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        a, b, spelled = self._encode_words(words)
        whole = np.ones(len(texts), bool)
        whole[text_of[~spelled[word_of]]] = False
        word_of, text_of = word_of[whole[text_of]], text_of[whole[text_of]]

        group_ends = np.intersect1d(a.byte_ends, b.byte_ends)
        groups = [np.searchsorted(group_ends, side.byte_ends) for side in (a, b)]
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) * spelled)
        groups_to = np.searchsorted(group_ends, word_ends, "right")

        def per_text(up_to: np.ndarray) -> np.ndarray:
            values = np.diff(up_to, prepend=0)[word_of]
            return np.bincount(text_of, values, len(texts)).astype(np.int64)

        described = _describe(a.ids, b.ids, *groups, len(group_ends), groups_to)
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)),
            described.take(pa.array(word_of)))
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else ""
                   for t in pc.binary_join(lists, ";").to_pylist()]
        pairs, weights, pairs_to = _links(a.ids, b.ids, *groups, groups_to)
        linked, at, n = _texts_and_pairs(text_of, word_of, pairs, weights, pairs_to, len(words))
        return AlignedTexts(
            per_text(a.ends), per_text(b.ends), per_text(groups_to),
            np.bincount(linked, n, len(texts)).astype(np.int64), digests, linked, at, n)

    def _encode_words(self, words: list[bytes]) -> tuple["_Tokens", "_Tokens", np.ndarray]:
        """Tokens of all words by both tokenizers; words that either does not spell out have none."""
        a = self.first.encode_pieces(words)
        rests = [w[1:].decode() for w in words]
        lists = self.second.encode(rests, num_threads=1)
        lists = [ids if rest else self.lone_space for ids, rest in zip(lists, rests, strict=True)]
        b_ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        b = np.fromiter(chain.from_iterable(lists), np.uint32, b_ends[-1] if len(lists) else 0), b_ends
        spelled = np.ones(len(words), bool)
        joined = b"".join(words)
        for (ids, ends), (chars, char_ends) in ((a, self.first_bytes), (b, self.second_bytes)):
            spelling, stops = gather(chars, char_ends, ids)
            if spelling.tobytes() != joined:
                stops = np.append(0, stops)[ends]
                spelled &= [spelling[s:e].tobytes() == w for s, e, w in
                            zip([0, *stops[:-1].tolist()], stops.tolist(), words, strict=True)]
        sides = []
        for (ids, ends), (_, char_ends) in ((a, self.first_bytes), (b, self.second_bytes)):
            if not spelled.all():
                lengths = np.diff(ends, prepend=0) * spelled
                ids, ends = gather(ids, ends, np.flatnonzero(spelled))[0], np.cumsum(lengths)
            sides.append(_Tokens(ids, ends, np.cumsum(np.diff(char_ends, prepend=0)[ids])))
        return *sides, spelled


@dataclass
class _Tokens:
    """Ids of all words in a row, where each word's ids end, and where each id's bytes end."""

    ids: np.ndarray
    ends: np.ndarray
    byte_ends: np.ndarray


def _laid_out(spellings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each token's bytes end."""
    return np.frombuffer(b"".join(spellings), np.uint8), np.cumsum([len(x) for x in spellings])


def _describe(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, n_groups: int,
              groups_to: np.ndarray) -> pa.Array:
    """Each word's groups as text: ids joined by commas, sides by a bar, groups by semicolons."""
    sides = []
    for ids, groups in ((a, a_groups), (b, b_groups)):
        bounds = np.searchsorted(groups, np.arange(n_groups + 1)).astype(np.int32)
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids).cast(pa.string())), ","))
    both = pc.binary_join_element_wise(*sides, "|")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, groups_to).astype(np.int32)), both), ";")


def _links(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray,
           groups_to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of ids that share a group, how often they do, and where each word's pairs end.

    Repeated ids of a group are counted, not listed, so a long run of one
    character stays small.
    """
    a_keys, a_n = np.unique(a_groups << 32 | a, return_counts=True)
    b_keys, b_n = np.unique(b_groups << 32 | b, return_counts=True)
    group = a_keys >> 32
    partners, partners_to = gather(
        np.arange(len(b_keys)), np.searchsorted(b_keys >> 32, np.arange(groups_to[-1] if len(groups_to) else 0), "right"),
        group)
    mine = np.repeat(np.arange(len(a_keys)), np.diff(partners_to, prepend=0))
    pairs = (a_keys[mine] & 0xFFFFFFFF) << 32 | b_keys[partners] & 0xFFFFFFFF
    return pairs, a_n[mine] * b_n[partners], np.searchsorted(group[mine], groups_to)


def _texts_and_pairs(text_of: np.ndarray, word_of: np.ndarray, pairs: np.ndarray, weights: np.ndarray,
                     pairs_to: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, occurrences) for every pair that a text holds, sorted."""
    used, times = np.unique(text_of * n_words + word_of, return_counts=True)
    text, word = used // max(n_words, 1), used % max(n_words, 1)
    known, pair_no = np.unique(pairs, return_inverse=True)
    rows, stops = gather(np.arange(len(pairs)), pairs_to, word)
    lengths = np.diff(stops, prepend=0)
    keys, at = np.unique(np.repeat(text, lengths) * max(len(known), 1) + pair_no[rows], return_inverse=True)
    n = np.bincount(at, weights[rows] * np.repeat(times, lengths), len(keys)).astype(np.int64)
    return keys // max(len(known), 1), known[keys % max(len(known), 1)], n


def _byte_level_chars() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}
