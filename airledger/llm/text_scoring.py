"""Scoring a corpus with a language model learnt from it: byte contexts, and word counts as a baseline."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import slices, written
from airledger.llm.gram_tables import context_table, score_grams, seen_grams, suffix
from airledger.llm.lookup import Lookup
from airledger.llm.prediction import ORDER, Trie, stream, suffixes
from airledger.llm.shingles import word_hashes

#: Most grams, and most words, that every task holds; the most frequent are taken. What rarer ones add to
#: a score comes by a join with the tables of all counts.
TRIE_GRAMS = 1_500_000
FREQUENT_WORDS = 1_000_000
#: Stands for the end of a text among the words.
END_WORD = 1
_TALLIED = 1_500_000
#: Bytes of text looked at together; a byte takes about 100 more while it is scored.
_TOGETHER = 1 << 20
_WORD, _GRAM = 0, 1


class Tally:
    """Counts of numbers, given in arrays."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in self.parts) > _TALLIED:
            self.parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, place = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in self.parts]))
        return keys, counts


def count_corpus(texts: DataFrame) -> DataFrame:
    """How often each word and each highest-order gram occurs: ``kind``, ``key`` and ``held``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {_WORD: Tally(), _GRAM: Tally()}

        def rows(kind: int) -> pa.RecordBatch:
            keys, counts = tallies[kind].total()
            tallies[kind] = Tally()
            return pa.RecordBatch.from_pydict(
                {"kind": np.full(len(keys), kind, np.int32), "key": keys.view(np.int64), "held": counts}
            )

        for batch in batches:
            for part in slices(batch, "text", _TOGETHER):
                words, _ = word_hashes(part.column("text"))
                tallies[_WORD].add(np.append(words, np.full(part.num_rows, END_WORD, np.uint64)))
                tallies[_GRAM].add(stream(part.column("text"))[0])
                for kind, tally in tallies.items():
                    if len(tally.parts[0][0]) > _TALLIED // 2:
                        yield rows(kind)
        yield rows(_WORD)
        yield rows(_GRAM)

    found = texts.select("text").mapInArrow(counted, "kind int, key long, held long")
    return found.groupBy("kind", "key").agg(F.sum("held").alias("held"))


def most_frequent(counts: DataFrame, most: int, value: str = "held") -> tuple[np.ndarray, np.ndarray]:
    """The keys above the lowest count that at most ``most`` keys reach, and their counts or another value."""
    level = F.floor(F.log2("held") * 4)
    bound, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        bound = row["level"]
    if bound is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = counts.where(level >= bound).select("key", value).toArrow()
    return rows["key"].to_numpy().view(np.uint64), rows[value].to_numpy()


class FrequentGrams:
    """Probabilities of frequent grams of the highest order, where the trie of all grams is too large."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.grams = Lookup(grams)
        self.scores = np.append(scores, np.nan)  # place -1: not held

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after its context; NaN if it is not held."""
        return self.scores[self.grams.find(suffixes(grams, ORDER))]


@dataclass(frozen=True)
class CorpusModel:
    """Grams and the frequent words' counts, as every task holds them, and the tables of all counts.

    ``gram_tables`` (all grams, all contexts) is None if the tasks hold the trie of all grams.
    """

    grams: Trie | FrequentGrams
    gram_tables: tuple[DataFrame, DataFrame] | None
    frequent: Lookup
    log_counts: np.ndarray
    counts: DataFrame
    tokens: int
    distinct: int


def learn_corpus(texts: DataFrame) -> CorpusModel:
    """Counts every text of ``texts``; a null text is an empty one. Without any, all bytes are equally likely."""
    counts = written(count_corpus(texts), "corpus-counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "held")
    tokens, distinct = words.agg(F.coalesce(F.sum("held"), F.lit(0)), F.count(F.lit(1))).first()
    lengths = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length")
    grams = counts.where(F.col("kind") == _GRAM).select("key", "held", lengths)
    grams = grams.select(suffix("key", "length").alias("key"), "held").groupBy("key").agg(F.sum("held").alias("held"))
    grams = written(grams, "grams")
    if grams.count() <= TRIE_GRAMS:
        rows = grams.toArrow()
        held, tables = Trie(rows["key"].to_numpy().view(np.uint64), rows["held"].to_numpy()), None
    else:
        tables = grams, context_table(grams)
        held = FrequentGrams(*most_frequent(seen_grams(*tables), TRIE_GRAMS, "score"))
    frequent, often = most_frequent(words, FREQUENT_WORDS)
    return CorpusModel(held, tables, Lookup(frequent), np.append(np.log10(often + 1.0), 0.0), words, tokens, distinct)


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """The model's log10 probability of every whole text, beside that of a smoothed word count.

    Returns per row ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those the model has
    seen), ``train_tokens``, ``base_score`` (add-one word probabilities) and ``score`` (bytes in
    context). A-Z count as a-z. A null text is empty: its end alone is scored.
    """
    rows = docs.select("doc_id", "text")
    held = docs.sparkSession.sparkContext.broadcast((model.grams, model.frequent, model.log_counts))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams, frequent, log_counts = held.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", _TOGETHER):
                grams, bounds = stream(part.column("text"))
                score = known_grams.log10(grams)
                lacking = np.isnan(score)
                score = np.add.reduceat(np.where(lacking, 0.0, score), bounds[:-1])
                open_ = np.append(0, np.cumsum(lacking))[bounds]
                words, first = word_hashes(part.column("text"))
                ends = np.arange(1, len(first))
                words = np.insert(words, first[1:], np.uint64(END_WORD))
                first = first + np.append(0, ends)
                place = frequent.find(words)
                known = place >= 0
                base = np.add.reduceat(np.where(known, log_counts[place], 0.0), first[:-1])
                rare = np.append(0, np.cumsum(~known))[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + part.num_rows)),
                        part.column("doc_id"),
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                        pa.array(base),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~known].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(open_, pa.int32()), pa.array(grams[lacking].view(np.int64))),
                    ],
                    ["row", "doc_id", "n_tokens", "n_frequent", "frequent_score", "score", "rare", "open"],
                )
                row += part.num_rows

    schema = (
        f"row long, doc_id {kind}, n_tokens long, n_frequent long, frequent_score double, score double, "
        "rare array<long>, open array<long>"
    )
    scores = written(rows.mapInArrow(scored, schema), "text-scores")
    rare = scores.select("row", F.explode("rare").alias("key")).join(model.counts, "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("held") + 1)).alias("rare_score"))
    base = (
        F.col("frequent_score")
        + F.coalesce("rare_score", F.lit(0.0))
        - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    )
    score = F.col("score")
    if model.gram_tables:
        lacking = scores.select("row", F.explode("open").alias("gram")).withColumn("key", suffix("gram", str(ORDER + 1)))
        found = score_grams(lacking.select("key").distinct(), *model.gram_tables).withColumnRenamed("score", "open_score")
        found = lacking.join(found, "key").groupBy("row").agg(F.sum("open_score").alias("open_score"))
        scores = scores.join(found, "row", "left")
        score += F.coalesce("open_score", F.lit(0.0))
    return scores.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )
