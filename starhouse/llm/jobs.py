"""The corpus jobs as functions of a session and the folder of stored tables."""

from __future__ import annotations

import os
import secrets
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.config import checkpoint_dir, join_path, warehouse_root

from . import (
    divergence, languages, licenses, linked_tokens, mixing, near_duplicates, nearest, packing, pii, token_counts,
    token_files, toxicity, vector_duplicates,
)

END_OF_TEXT = 2
_DRAWN_KEY = secrets.token_bytes(32)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder on the storage that all executors share."""
    return join_path(checkpoint_dir(spark) or warehouse_root(spark), f"{purpose}-{uuid.uuid4()}")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies for every document, and the one document of each that stays."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.drop("group_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in 4,096-token training sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"),
                                    tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; documents without words stay."""
    return near_duplicates.distinct_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the source mix, repeated or cut as the mix takes them."""
    others = F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)
                                             if c != "text"]).alias("others")
    mixed = mixing.mixed_documents(mixing.mix_sources(docs.select("doc_id", "text", "source", others)))
    return _with_length(mixed.select(*[F.col("text") if c == "text" else F.col(f"others.c{i}").alias(c)
                                       for i, c in enumerate(docs.columns)]))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4,096 tokens: the ids of every piece and its place."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the table ``labels``."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    return _with_length(pii.replace_entities(docs, surrogate_key()))


def surrogate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many there are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_entities(docs, surrogate_key(), count_col="n_replaced")


def surrogate_key() -> bytes:
    """The content of the file that ``SURROGATE_KEY_FILE`` names; drawn once for the process if unset.

    It is no setting of the session, as Spark's event log shows those in clear text.
    """
    path = os.environ.get("SURROGATE_KEY_FILE")
    return Path(path).read_bytes().strip() if path else _DRAWN_KEY


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep the stored text length in step with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def vector_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return vector_duplicates.vector_duplicates(table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to each one whose id is divisible by 100."""
    rows = table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in every document, with their place and coverage."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the table's own language column."""
    docs = table(spark, folder, "documents")
    return languages.predict_languages(docs, languages.fit_languages(docs))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus as binary token files; where each document lies in them, as read back."""
    target = new_folder(spark, "token-files")
    token_files.write_token_files(
        table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    stored = token_files.read_token_files(spark, target)
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language."""
    target = new_folder(spark, "term-counts")
    divergence.count_terms(table(spark, folder, "documents")).write.parquet(target)
    return divergence.source_divergence(spark.read.parquet(target))


def linked_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    return linked_tokens.link_tokens(
        table(spark, folder, "documents"), new_folder(spark, "linked-tokens"),
        tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
