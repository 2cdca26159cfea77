"""Token files, linked tokens and source divergence against brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import alignment, divergence, linked_tokens, token_counts, token_files
from starhouse.llm.tokenizer import TextEncoder, read_definition

# Columns named like the operators' own ones must not disturb them.
DOCS = "doc_id long, text string, lang string, source string, id string, run long, n long, term string"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_rows() -> list[tuple]:
    """Made-up documents: NULLs, empty, repeated and very long texts, control characters, special strings."""
    texts = [None, "", " ", "a", "a  b\n c ", "It's one, two <|endoftext|> three.", "ab▁c d", "\x00 é　x é x", "漢字 かな 漢字",
             "a" * 5000 + " b", "Ärger ärger and AND and.", "one two three " * 9000, "two three", "two three", "three"]
    rows = [(k, t, "en" if k % 3 else "de", f"s{k % 4}") for k, t in enumerate(texts)]
    rows += [(3, "a", "en", "s3"), (None, "no id", None, None), (90, "two", "fr", "only"), (91, "x", "", "s0")]
    return [(*r, "x", 1, 2, "t") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_shared_pieces_encode_like_whole_texts(name):
    texts = [r[1] or "" for r in odd_rows()] + ["don't-'s 3.4a_b", "\n\n a\t\n b", "é, f", "x<|endoftext|>"]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(read_definition(tokenizer_path(name)))
    for _ in range(2):  # the second time from the memo
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_batch(texts)]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_text_without_white_space_is_counted_fast():
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in ("abcXYZ019" * 90_000, "abc,XYZ.019" * 70_000):
        start = time.process_time()
        want = tokenizer.encode(text).ids
        whole = time.process_time() - start
        got = token_counts.encode_in_chunks(tokenizer, text, 1 << 16, 512)
        assert got.tolist() == want
        assert time.process_time() - start < 10 * whole + 2


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_give_their_ids_back(plane_bits):
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50_000, 1001), np.array([0, 2 ** 32 - 1]), np.zeros(5), np.empty(0)):
        ids = ids.astype(np.uint32)
        planes = token_files.to_planes(ids, plane_bits)
        assert (token_files.from_planes(planes, len(ids), plane_bits) == ids).all()
    assert token_files.to_planes(np.zeros(9, np.uint32), plane_bits) == []


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_a_token_file_reads_any_range(tmp_path, plane_bits):
    rng = np.random.default_rng(2)
    stored = [(k, rng.integers(0, 50_000, n).astype(np.uint32)) for k, n in enumerate([3, 0, 200_000, 70_000, 1])]
    store, root = token_files.open_folder(str(tmp_path))
    writer = token_files.TokenFileWriter(store.open_output_stream(f"{root}/x"), pa.int64(), plane_bits, 3)
    for doc_id, ids in stored:
        writer.add(doc_id, ids)
    writer.close()
    whole = np.concatenate([ids for _, ids in stored])
    with store.open_input_file(f"{root}/x") as stream:
        file = token_files.TokenFile(stream)
        assert [(k, ids.tolist()) for k, _, ids in file.documents()] == [(k, ids.tolist()) for k, ids in stored]
        for a, b in [(0, 5), (65_530, 65_540), (131_072, 131_072), (100_000, len(whole) + 9)]:
            assert (file.ids(a, b) == whole[a:b]).all()


def test_stored_corpus_is_in_order_and_complete(spark, docs, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, end_id=7)
    got = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((-1 if r[0] is None else r[0], tokenizer.encode(r[1] or "").ids + [7]) for r in odd_rows())
    read = [(-1 if r["id"] is None else r["id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got]
    assert sorted(read) == want
    assert [i for i, _ in read] == [i for i, _ in want]
    assert [r["start"] for r in got] == np.cumsum([0, *(len(ids) for _, ids in read[:-1])]).tolist()
    token_files.write_token_files(empty, str(tmp_path / "b"), path, end_id=7)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def brute_links(text: str | None) -> tuple:
    """Tokens, groups and links of one text, followed byte by byte."""
    none = (0, 0, 0, 0, "", Counter())
    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    chars = alignment._byte_level_chars()
    if not text:
        return none
    a, b = first.encode(" " + text).ids, second.encode(text)
    spelled = [[bytes(chars[c] for c in first.id_to_token(k)) for k in a],
               [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else
                second.id_to_piece(k).replace("▁", " ").encode() for k in b]]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return none
    ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelled]
    both = sorted(set(ends[0]) & set(ends[1]))
    groups, links, i, j = [], Counter(), 0, 0
    for end in both:
        ga, gb = [], []
        while i < len(a) and ends[0][i] <= end:
            ga.append(a[i])
            i += 1
        while j < len(b) and ends[1][j] <= end:
            gb.append(b[j])
            j += 1
        groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
        links.update((x, y) for x in ga for y in gb)
    return len(a), len(b), len(groups), links.total(), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_links_and_their_counts(docs, empty, tmp_path, monkeypatch):
    # One merge level per two runs, so that several levels are needed; tasks fork with these values.
    monkeypatch.setattr(linked_tokens, "FAN_IN", 2)
    monkeypatch.setattr(linked_tokens, "RUNS_PER_TASK", 1)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    got = linked_tokens.link_tokens(docs, str(tmp_path / "a"), *paths).collect()
    each = [(r[0], brute_links(r[1])) for r in odd_rows()]
    held = Counter(pair for _, b in each for pair in b[5])
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    want = Counter((i, *b[:4], sum(m for p, m in b[5].items() if held[p] == highest[p[0]]),
                    sum(m * held[p] for p, m in b[5].items()), b[4]) for i, b in each)
    assert Counter(map(tuple, got)) == want
    assert linked_tokens.link_tokens(empty, str(tmp_path / "b"), *paths).count() == 0


def test_packed_numbers_and_merged_runs():
    values = np.array([0, 5, 2 ** 40, 1])
    assert linked_tokens.unpack(linked_tokens.pack(values)).tolist() == values.tolist()
    runs = [{1: 2, 5: 1, 1 << 33: 4}, {5: 3}, {1: 1, 7: 1}]
    table = pa.table({c: [linked_tokens.pack(v) for v in column] for c, column in (
        ("pairs", [np.diff(sorted(r), prepend=0) for r in runs]), ("counts", [np.array([r[k] for k in sorted(r)]) for r in runs]))})
    assert list(linked_tokens.merged(table)) == [(1, 3), (5, 4), (7, 1), (1 << 33, 4)]


def brute_divergence(rows: list[tuple]) -> set:
    """Every rank from plain dictionaries over all terms."""
    lower = {c: c + 32 for c in range(65, 91)}
    held, docs_with = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(lower) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or "", source or ""].update(words)
        docs_with[lang or ""].update(set(words))
    out = set()
    for lang, in_docs in docs_with.items():
        kept = [t for t, n in in_docs.items() if n >= 3]
        sources = {s: n for (other, s), n in held.items() if other == lang}
        def chances(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (count[t] + 1) // total for t in kept]
        p = {s: chances(n) for s, n in sources.items()}
        whole = chances(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode()) for o in p if o != s)
            terms = sorted((-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(kept, p[s], whole)
                           if sources[s][t] and a > b)
            for part, ranked in (("pair", pairs), ("term", terms[:5])):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(ranked, 1)}
    return out


def test_divergence_of_sources(spark, docs, empty, tmp_path):
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("x", "Y", "é", "zz")]
    more = [(k, " ".join(rng.choice(words[k % 7:], 60)), "it", f"s{k % 5}", "", 0, 0, "") for k in range(60)]
    for name, rows in (("odd", odd_rows()), ("many", more)):
        frame = spark.createDataFrame(rows, DOCS)
        divergence.count_terms(frame).write.parquet(str(tmp_path / name))
        got = divergence.source_divergence(spark.read.parquet(str(tmp_path / name)), top_terms=5).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == brute_divergence(rows)
    assert divergence.source_divergence(divergence.count_terms(empty)).count() == 0


def test_sources_of_many_tiles(spark, docs, monkeypatch):
    want = divergence.source_divergence(divergence.count_terms(docs))
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
    tiled = divergence.source_divergence(divergence.count_terms(docs))
    assert tiled.exceptAll(want).count() == want.exceptAll(tiled).count() == 0
    assert want.where(F.col("part") == "pair").count() > 0
