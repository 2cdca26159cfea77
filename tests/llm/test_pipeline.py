"""The whole chain of corpus stages, on documents whose extra columns have awkward names."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
from test_texts import changed, prose
from tokenizers import Tokenizer

EXTRA = {"_id": "long", "_text_key": "string", "size": "string", "_new": "long", "row": "string"}


def test_each_stage_takes_effect_and_keeps_all_columns(spark, tmp_path):
    # Made-up documents: a third toxic by one word, near copies, an e-mail address, NULL and empty texts.
    texts = [changed(prose(i, 120), [60]).replace("other", "vile" if i % 3 == 0 else "mild") for i in range(150)]
    texts += [changed(texts[1], [7]), texts[1], "Write to jane.roe@mailbox.example today. " + prose(900, 40), None, ""]
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t), i, f"k{i}", f"s{i}", -i, None) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long, text string, lang string, source string, n_chars long",
                        *(f"`{c}` {t}" for c, t in EXTRA.items())])
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150 and i % 3 == 0)) for i in range(len(texts))],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        after = spark.read.parquet(f"{folder}/{name}")
        if name != "packing":
            assert after.columns == docs.columns
            kept[name] = after.collect()
            for r in kept[name]:
                i = r["doc_id"]
                assert (r["_id"], r["_text_key"], r["size"], r["_new"], r["row"]) == (i, f"k{i}", f"s{i}", -i, None)
                assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))
        docs = after

    left = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    clean = {i for i in range(len(texts)) if i >= 150 or i % 3}
    assert len(left["toxicity"] ^ clean) <= 5
    assert left["toxicity"] - left["near_duplicates"] == {150, 151} & left["toxicity"]
    private = {r["doc_id"]: r["text"] for r in kept["personal_data"]}
    assert private.keys() == left["near_duplicates"]
    assert "jane" not in private[152] and "@" in private[152] and private[152].endswith(prose(900, 40))
    assert left["mixing"] <= left["personal_data"]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in kept["mixing"])
    pieces = docs.collect()
    ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in pieces])
    assert sorted(ids.tolist()) == sorted(i for doc in expected for i in doc)


def test_run_returns_the_packed_pieces(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
