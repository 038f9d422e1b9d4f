"""Runnable corpus jobs: each reads the tables of one folder and returns its result DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    exact_dedup, language_id, mixing, near_dedup, phrases, pieces, quality_rules, repeated_text, secret_scan, text_scoring, warc,
)
from airledger.llm.common import crc32_of_id
from airledger.session import scratch_path
from airledger.sources.tables import read_table


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger that starts empty."""
    documents = read_table(spark, tables_dir, "documents")
    return secret_scan.secrets_by_document(documents, scratch_path(spark, "secret-ledger"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality_rules.judge_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each document's text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archived_pages(warc.archive_pages(read_table(spark, tables_dir, "pages")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = crc32_of_id("doc_id") % 4 == 2
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify_languages(documents, model).withColumn("held_out", held_out)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=4)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document; a seventh of them is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = crc32_of_id("doc_id") % 7 == 2
    model = text_scoring.learn_corpus(documents.where(~held_out))
    return text_scoring.score_texts(documents, model).withColumn("held_out", held_out)


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once text of earlier documents is removed."""
    cut = repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as pieces of the public 32,000-piece vocabulary, checked by decoding them again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = pieces.PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), model)


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))
