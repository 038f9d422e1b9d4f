"""Exact deduplication that no group of copies, however large, brings to a single task.

Copies are combined three times: within each task (the partial step of the first grouping), within
each salted share of a digest group, and across the shares. The full text is part of every grouping
key, so only identical texts ever meet; the digest only decides where they meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import ROW, id_and_text, keep_rows, numbered, one_of_each

SALTS = 16


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """One row per document: which copy of its text stays, and how many copies there are.

    Returns ``doc_id``, ``keep_id`` (the largest id among the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty; empty texts are copies of each
    other. Rows that repeat an id and text are copies that share one decision. A null id loses to
    any other. Should two different texts ever share a digest, the job stops instead of merging them.
    """
    rows = id_and_text(docs, id_column, text_column).withColumn("digest", digest(F.col("text")))
    shares = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    texts = shares.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    one_text = F.when(F.count(F.lit(1)) == 1, F.max("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts share one digest")).cast("long")
    )
    winners = texts.groupBy(F.col("digest").alias("text_sha256")).agg(
        one_text.alias("keep_id"), F.max("group_size").alias("group_size")
    )
    members = rows.select("doc_id", F.col("digest").alias("text_sha256"))
    return members.join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without the copies that lose to another row; all columns stay."""
    rows = numbered(docs)
    copies = exact_duplicates(rows, id_column=ROW)
    return keep_rows(rows, one_of_each(rows, copies, "text_sha256", largest=True))
