"""Quality rules whose thresholds come with a guarantee against rejecting good documents.

Text measures are compared with cutoffs. A cutoff is used in a stratum (a language, say) only if
labelled good documents of that stratum prove, by an exact binomial test, that it rejects at most
the allowed share of good documents. Each measure's grid runs from lenient to strict and stops at
the first cutoff that fails its test, which needs no correction along the grid; the error level is
split evenly over all strata and measures (Bonferroni), and the allowed share over the measures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import ROW, keep_rows, numbered, words, written

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose measure lies above a cutoff of the grid (lenient first)."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]

    @property
    def value(self) -> Column:
        return F.coalesce(F.expr(self.measure).cast("double"), F.lit(0.0))


RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", (1.0, 0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    Rule("repeated_lines", "n_dup_lines / nullif(n_words, 0)", (0.3, 0.2, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15)),
    Rule("long_words", "word_chars / nullif(n_words, 0)", (40.0, 25.0, 20.0, 15.0, 12.0, 11.0, 10.0, 9.0)),
)


def _repeat_words(found: list[bytes]) -> int:
    """Words inside a 3-word window that the text holds at least twice."""
    first: dict[tuple[bytes, bytes, bytes], int] = {}
    starts: set[int] = set()
    for i, window in enumerate(zip(found, found[1:], found[2:])):
        j = first.setdefault(window, i)
        if j != i:
            starts.add(i)
            starts.add(j)
    covered, end = 0, 0
    for i in sorted(starts):
        covered += i + 3 - max(i, end)
        end = i + 3
    return covered


def _measure(text: str | None) -> tuple[int, int, int, int, int]:
    found = words(text)
    if not found:
        raw = (text or "").encode()
        return 0, 0, len(raw) - len(raw.translate(None, _SYMBOLS)), 0, 0
    raw = text.encode()
    seen: set[bytes] = set()
    repeated = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip(_SPACES):
            seen.add(line)
    return (
        len(found),
        len(raw.translate(None, _SPACES + _CONTINUATION)),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        repeated,
        _repeat_words(found),
    )


def measure_texts(docs: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, ``stratum`` and the measures of the whole text.

    The measures count words, their code points, symbols, repeated lines and repeated words. A null
    or empty text measures 0 throughout.
    """
    rows = docs.select("doc_id", F.col(stratum_column).cast("string").alias("stratum"), "text")
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(x.as_py()) for x in batch.column("text")]
            counts = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *counts], ["doc_id", "stratum", *names])

    return rows.mapInArrow(measured, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, stratum string, {MEASURES}")


def binomial_tail(rejected: int, good: int, share: float) -> float:
    """Chance of at most ``rejected`` rejections among ``good`` documents if each has chance ``share``."""
    if rejected >= good:
        return 1.0
    log = lambda k: (
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
        + k * math.log(share) + (good - k) * math.log1p(-share)
    )
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(rejected + 1)))


def certified_cutoffs(
    holdout: DataFrame, rules: tuple[Rule, ...] = RULES, false_rejections: float = 0.05, error: float = 0.05
) -> dict[tuple[str | None, str], float]:
    """The strictest proven cutoff for each stratum and rule.

    ``holdout`` holds the measures and ``stratum`` of labelled good documents. With probability
    ``1 - error`` all strata at once lose at most the share ``false_rejections`` of their good
    documents to the rules. A stratum with too few labels to prove anything gets no cutoff. One row
    of counts per stratum reaches the driver.
    """
    counts = [
        F.count_if(rule.value > cutoff).alias(f"{rule.name}_{i}")
        for rule in rules
        for i, cutoff in enumerate(rule.cutoffs)
    ]
    strata = holdout.groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *counts).collect()
    level = error / max(1, len(strata) * len(rules))
    cutoffs = {}
    for row in strata:
        for rule in rules:
            for i, cutoff in enumerate(rule.cutoffs):
                if binomial_tail(row[f"{rule.name}_{i}"], row["good"], false_rejections / len(rules)) > level:
                    break
                cutoffs[row["stratum"], rule.name] = cutoff
    return cutoffs


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    rules: tuple[Rule, ...] = RULES,
    false_rejections: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Measures every document and says whether it stays.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); rows with a null in either say nothing.
    Returns ``doc_id``, the measures, ``base_failed`` (under 50 words, or over half of the words
    repeat), ``failed_rules`` (the proven cutoffs it exceeds) and ``kept``. A null stratum is a
    stratum of its own. Repeated rows are judged one by one.
    """
    measured = written(measure_texts(docs, stratum_column), "text-measures")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    holdout = measured.where(~base_failed).join(good, "doc_id", "left_semi")
    cutoffs = certified_cutoffs(holdout, rules, false_rejections, error)
    failures = [
        F.when(F.col("stratum").eqNullSafe(F.lit(stratum)) & (rule.value > cutoff), F.lit(rule.name))
        for rule in rules
        for (stratum, name), cutoff in sorted(cutoffs.items(), key=str)
        if name == rule.name
    ]
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass every quality rule; all columns stay."""
    rows = numbered(docs)
    good = labels.where("quality = 1").select("doc_id", "quality").distinct()
    good = good.join(rows.select("doc_id", ROW), "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    return keep_rows(rows, judge_quality(rows.withColumn("doc_id", F.col(ROW)), good).where("kept"))
