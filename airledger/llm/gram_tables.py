"""The context model of ``prediction.Trie`` as tables, for corpora with more grams than a task can hold.

Grams and contexts are numbered as in the trie. A gram's probability follows from its own counts and
from the gram one byte shorter, so the tables are joined length by length. No key of these joins stands
for more than 256 rows, one for each byte in front of it or after it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import written
from airledger.llm.prediction import ORDER

_BYTES = (1 << 56) - 1
#: The context without bytes.
_EMPTY = 1 << 56


def suffix(key: str, length: str) -> Column:
    """The last ``length`` bytes of a gram, numbered with their length."""
    return F.expr(f"({key} & (shiftleft(1L, 8 * ({length})) - 1)) | shiftleft(CAST({length} AS LONG), 56)")


def _length(key: str) -> str:
    return f"CAST(shiftright({key}, 56) AS INT)"


def _context(key: str) -> Column:
    return F.expr(f"shiftright({key} & {_BYTES}L, 8) | ({key} & ~{_BYTES}L)")


def _shorter_context(key: str) -> Column:
    """The context without its first byte; null for the empty one. Its length counts the byte to come."""
    rest = f"({key} & (shiftleft(1L, 8 * ({_length(key)} - 2)) - 1)) | shiftleft(shiftright({key}, 56) - 1, 56)"
    return F.expr(f"CASE WHEN {key} <> {_EMPTY}L THEN {rest} END")


def context_table(grams: DataFrame) -> DataFrame:
    """What each context of ``grams`` (``key``, ``held``) costs to use and to leave, as log10.

    ``escape`` leaves it as the first one asked. Where it was left, ``left`` is what the next shorter
    context still offers, and ``left_escape`` leaves that one too.
    """
    grams = grams.select("key", "held", _context("key").alias("context"))
    totals = grams.groupBy("context").agg(F.sum("held").alias("total"), F.count(F.lit(1)).alias("kinds"))
    totals = written(totals, "context-totals")
    longer = grams.where(f"{_length('key')} > 1")
    longer = longer.select("context", suffix("key", f"{_length('key')} - 1").alias("key"))
    ruled_out = longer.join(grams.select("key", "held"), "key").groupBy("context").agg(F.sum("held").alias("ruled_out"))
    parents = totals.select(
        F.col("context").alias("parent"), F.col("total").alias("parent_total"), F.col("kinds").alias("parent_kinds")
    )
    both = totals.withColumn("parent", _shorter_context("context")).join(ruled_out, "context", "left")
    left = F.expr("log10(greatest(1, 2 * (parent_total - ruled_out)))")
    new = F.expr("parent_kinds - kinds")
    found = both.join(parents, "parent", "left").select(
        "context",
        "total",
        "kinds",
        F.expr("log10(kinds / (2 * total))").alias("escape"),
        left.alias("left"),
        F.when(new > 0, F.log10(new) - left).otherwise(0.0).alias("left_escape"),
    )
    return written(found, "contexts")


def seen_grams(grams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every gram of the highest order with its count and its log10 probability, ``score``."""
    longest = grams.where(f"{_length('key')} = {ORDER + 1}").withColumn("context", _context("key"))
    found = longest.join(contexts.select("context", "total"), "context")
    return written(found.select("key", "held", F.expr("log10((2 * held - 1) / (2 * total))").alias("score")), "gram-scores")


def score_grams(wanted: DataFrame, grams: DataFrame, contexts: DataFrame) -> DataFrame:
    """The log10 probability, ``score``, of each distinct ``key`` of ``wanted``, seen or not."""
    kinds = contexts.where(F.col("context") == _EMPTY).first()["kinds"]
    lengths = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length")
    nodes = wanted.select("key", lengths).select(suffix("key", "length").alias("key"), "length").distinct()
    nodes = nodes.withColumn("context", _context("key")).join(grams, "key", "left").join(contexts, "context", "left")
    nodes = written(nodes.withColumn("shorter", suffix("key", "length - 1")), "wanted-grams")

    # ``rest`` is what an unseen gram costs once its context was left.
    unseen = F.lit(-math.log10(max(1, 256 - kinds)))
    below = nodes.limit(0).select(F.col("key").alias("shorter"), *(F.lit(0.0).alias(c) for c in ("count_below", "rest_below", "score_below")))
    for length in range(1, ORDER + 2):
        rest = F.expr("CASE WHEN count_below > 0 THEN log10(2 * count_below - 1) - left ELSE left_escape + rest_below END")
        level = nodes.where(F.col("length") == length).join(below, "shorter", "left")
        level = level.withColumn("rest", unseen if length == 1 else rest).select(
            "key",
            "held",
            "rest",
            F.expr("""CASE WHEN held > 0 THEN log10((2 * held - 1) / (2 * total))
                WHEN total > 0 THEN escape + rest ELSE score_below END""").alias("score"),
        )
        below = level.toDF("shorter", "count_below", "rest_below", "score_below")
    return level.select("key", "score")
