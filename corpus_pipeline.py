"""From crawled documents to the token sequences of a training mix, one stage after the other.

Each stage takes the documents that its predecessor kept and returns those it keeps, with their
columns; the last returns tokens. ``run`` writes every stage's result to the shared folder, so a later
stage never repeats an earlier one's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import exact_dedup, mixing, near_dedup, pieces, quality_rules
from airledger.llm.common import written
from airledger.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that fail the quality rules."""
    return quality_rules.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixing.repeat_mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document of the mix as pieces of the vocabulary in ``TOKENIZER_DIR``."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
