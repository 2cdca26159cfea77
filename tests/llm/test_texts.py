"""Text operators against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import (
    languages, licenses, mixing, near_duplicates, packing, pii, token_counts, toxicity,
)

DOCS = "doc_id long, text string, source string, score double"
WORDS = [f"{a}{b}" for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "rt st nd ck lm".split()]


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


def changed(text: str, at: list[int]) -> str:
    words = text.split(" ")
    for k in at:
        words[k] = "other"
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, chains, NULLs, empty and short texts, repeats."""
    a, b = prose(1, 200), prose(2, 120)
    return [
        (1, a, "x", 0.5), (2, a, "x", None), (3, changed(a, [50, 120]), None, 1.0),
        (4, b, "y", 1.0), (5, changed(b, [20, 90]), "y", 1.0), (6, changed(b, [20, 90, 40, 70]), "", 1.0),
        (7, None, "y", 1.0), (8, "", "x", 1.0), (9, "one two", "x", 1.0), (10, "ONE \t two", "x", 1.0),
        (11, prose(3, 9000), "z", 1.0), (1, a, "x", 0.5), (None, prose(4, 50), None, None), (12, " \n ", "z", 1.0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs, path, chunk_chars=1000, overlap_chars=8).collect()
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t, *_ in odd_rows())
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)
    assert token_counts.count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("text", [
    "a" * 700 + " b" + "c" * 900, "ab  \n cd " * 300, " " * 900 + "x", "<|endoftext|> é　x" * 90])
def test_spliced_chunks_equal_the_whole(text):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = token_counts.encode_in_chunks(tokenizer, text, 200, 4).tolist()
    assert got == tokenizer.encode(text).ids


def brute_components(rows: list[tuple]) -> dict:
    """Smallest id reachable for each text, from all pairs of shingle sets."""
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [shingles(r[1]) for r in rows]
    part = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    ids = defaultdict(list)
    for r, p in zip(rows, part, strict=True):
        ids[p].append(r[0])
    return Counter((r[0], len(s), min((i for i in ids[p] if i is not None), default=None))
                   for r, s, p in zip(rows, sets, part, strict=True))


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == brute_components(odd_rows())
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BUCKET_BLOCK", 4)
    base = prose(5, 150)
    rows = [(i, changed(base, [7 * i % 150, 11 * i % 150]), "s", 0.0) for i in range(40)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == brute_components(rows)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 11, 12]


def test_packed_pieces_restore_the_documents(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 2, capacity=256, smallest_cut=16).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for i, text, *_ in odd_rows():
        want = np.array(tokenizer.encode(text or "").ids + [2], "<u4").tobytes()
        copies = sum(r[0] == i for r in odd_rows())
        if copies == 1:
            assert b"".join(p for _, p in sorted(pieces[i])) == want
        assert sum(len(p) for _, p in pieces[i]) == copies * len(want)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert 240 < at <= 256 or at & (at - 1) == 0
    assert packing.pack_documents(empty, path, 2).count() == 0


def test_mix_meets_each_source_budget(docs, empty):
    rows = mixing.mix_sources(docs.drop("score").withColumn("size", F.lit("clash"))).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        share = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(
            w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and share * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in sizes:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else share * weights[s])
        assert taken[s] == pytest.approx(targets[s], abs=2)  # two equal rows share the cut
    assert mixing.mix_sources(empty).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    mixed = mixing.mix_sources(docs)
    out = mixing.mixed_documents(mixed)
    assert out.columns == docs.columns
    words = sum(len((r["text"] or "").encode().split()) for r in out.collect())
    assert words == mixed.agg(F.sum("taken")).first()[0]


# Made-up personal data.
PERSONAL = [
    (1, "Write to ann.lee@mail1.example.com or call +1 (212) 555-0187 today."),
    (2, "ANN.LEE@MAIL1.EXAMPLE.COM paid with 4111 1111 1111 1111 from 10.1.2.3"),
    (3, "Mrs. Anna Smith met Mr Smith; order 4111111111111112 is no card"),
    (4, 'token = "0123456789abcdef0123456789abcdef01234567"'), (5, None), (6, ""), (7, "nothing here")]


def test_surrogates_keep_identity_and_format(spark):
    docs = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    out = {r["doc_id"]: r for r in pii.replace_entities(docs, b"key", count_col="n").collect()}
    assert [out[i]["n"] for i in range(1, 8)] == [2, 3, 3, 1, 0, 0, 0]
    assert (out[5]["text"], out[6]["text"], out[7]["text"]) == (None, "", "nothing here")
    mail = re.search(r"\S+@\S+", out[1]["text"])[0]
    assert mail != "ann.lee@mail1.example.com" and out[2]["text"].startswith(mail.upper())
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} today", out[1]["text"])
    first, second = re.fullmatch(r"Mrs\. \w+ (\w+) met Mr (\w+); order 4111111111111112 is no card", out[3]["text"]).groups()
    assert first == second != "Smith"


# Made-up people, numbers and secrets.
@pytest.mark.parametrize(("text", "hidden"), [
    ("Frau Anna-Lena Müller kam", ["Anna", "Lena", "Müller"]),
    ("Mr O'Brien's dog", ["Brien"]),
    ("Dr Anna Maria Schmidt left", ["Anna", "Maria", "Schmidt"]),
    ("Prof. Dr. Weber spoke", ["Weber"]),
    ("Mr Smith came. Later Smith said", ["Smith"]),
    ("call +14155550123 now", ["4155550123"]),
    ("call +49 30 1234567 now", ["1234567"]),
    ("call (415) 555-0123 now", ["555-0123"]),
    ("call 415-555-0123 now", ["555-0123"]),
    ("call 030 1234567 now", ["1234567"]),
    ("password: hunter2", ["hunter2"]),
    ("use ghp_abcdEFGH1234567890abcd here", ["abcdEFGH1234567890abcd"]),
    ("use sk-abcdEFGH1234567890abcd here", ["abcdEFGH1234567890abcd"]),
])
def test_no_part_of_an_entity_stays(text, hidden):
    found = [{"kind": k, "form": f, "surrogate": pii.surrogate(b"key", k, f, 0)} for *_, k, f in pii.find_entities(text)]
    out, _ = pii._rewritten(text, found)
    assert not [part for part in hidden if part in out]
    assert out.split()[0] == text.split()[0]


def test_a_person_named_again_keeps_the_surrogate(spark):
    docs = spark.createDataFrame([(1, "Mr Smith came. Smith said so.")], "doc_id long, text string")
    text = pii.replace_entities(docs, b"key").first()["text"]
    assert re.fullmatch(r"Mr (\w+) came\. \1 said so\.", text) and "Smith" not in text


def test_dates_are_no_phone_numbers():
    assert not list(pii.find_entities("on 01-02-2024 10:30 and 2024-01-02"))


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(pii, "surrogate", lambda key, kind, form, attempt: f"{len(form) % 2}{'x' * attempt}")
    entities = spark.createDataFrame([("email", "a" * n) for n in range(1, 6)] + [("email", "1")], "kind string, form string")
    rows = pii._distinct_surrogates(entities, b"key").collect()
    assert len({r["surrogate"] for r in rows}) == 6 and "1" not in {r["surrogate"] for r in rows}


def test_licenses_are_found_with_changed_words(spark):
    mit = licenses.TEMPLATES[1][1]
    rows = [(1, prose(6, 500) + ". Released under the MIT License. " + prose(7, 30)),
            (2, mit.replace("free of charge", "without any charge") + " and more"), (3, "my driving licence"),
            (4, None), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "MIT"), (2, "MIT")}
    one = next(r for r in got if r["doc_id"] == 1)
    assert rows[0][1][one["start"]:one["end"]] == "Released under the MIT License" and one["coverage"] == 1


@pytest.mark.parametrize(("text", "names"), [
    ("Released under the BSD License.", set()), ("Released under the MIT License.", {"MIT"}),
    ("Licensed under CC BY 4.0.", {"CC-BY-4.0"}), ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
    ("Licensed under the GNU Lesser General Public License v2.1.", {"LGPL-2.1"}),
    ("This work is licensed under the GNU Affero General Public License, version 3.", {"AGPL-3.0"}),
    *[(text.translate({123: None, 125: None}), {name}) for name, text in licenses.TEMPLATES],
])
def test_kindred_licenses_are_told_apart(text, names):
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    around = f"{prose(8, 60)}. {text} {prose(9, 60)}"
    assert {name for name, *_ in scanner.scan(around)} == names


def test_patience_aligns_gaps():
    a, b = "x a b q c d y".split(), "a b z c d w".split()
    assert [(a[i], b[j]) for i, j in sorted(licenses.patience(a, b))] == [(w, w) for w in "abcd"]


def test_held_out_languages_are_recognised(spark):
    alphabets = {"aa": "bake lomi", "bb": "zuxy wrvq"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join("".join(rng.choice(list(letters.replace(" ", "")), 4)) for _ in range(30)), name)
            for i, (name, letters) in enumerate(list(alphabets.items()) * 40)]
    rows += [(900, "123 !", "aa"), (901, None, "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.predict_languages(docs, languages.fit_languages(docs)).collect()}
    assert all(got[i]["lang_pred"] == name for i, _, name in rows[:80])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in got.items())


def test_held_out_toxicity_is_recognised(spark):
    rows = [(i, changed(prose(i, 120), [60]).replace("other", "vile" if i % 3 == 0 else "mild"), i % 3 == 0)
            for i in range(150)] + [(500, None, False), (501, "", False)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs, model).collect()
    truth = {i: y for i, _, y in rows}
    held = [r for r in got if r["held_out"]]
    assert len(got) == len(rows) and np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.95
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {500, 501} <= {r["doc_id"] for r in kept.collect()}
    no_labels = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), no_labels).count() == 0
