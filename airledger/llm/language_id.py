"""Language identification by nearest centroid.

A text is its vector of letter trigrams, weighted by TF-IDF and scaled to length one. Each language
has several centroids, found by clustering labelled texts, so that a language may hold several kinds
of text. The nearest centroid by cosine gives the language; a text further from it than nearly all
labelled texts of that language were is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import slices, written

#: Trigrams are counted in so many hashed places.
FEATURES = 1 << 13
#: Labelled texts that each language is learnt from, about; the others are left for testing.
TEXTS_PER_LANGUAGE = 1500
CENTROIDS = 4
#: Share of a language's own training texts that lies beyond its rejection distance.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_TO_SPACE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row of hashed trigram counts per text, over the whole text in lower case."""
    lower = [(x.as_py() or "").lower().encode().translate(_TO_SPACE) for x in texts]
    counts = np.zeros((len(lower), FEATURES), np.float32)
    for row, text in zip(counts, lower):
        b = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
        grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        grams = grams[(b[1:-1] != 32) | (b[:-2] != 32)]  # runs of spaces say nothing
        row[:] = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=FEATURES)
    return counts


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; term frequencies count by their logarithm. No letters: all 0."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clustered(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the text furthest from all centres chosen so far."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres[np.linalg.norm(centres, axis=1) > 0]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as rows, the language and the least accepted cosine of each, and the trigrams' weights."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine to its nearest centroid (0 to 1) and rejection of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        cosines = unit_vectors(trigram_counts(texts), self.idf) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        best = np.clip(cosines[np.arange(len(nearest)), nearest], 0.0, 1.0).astype(float)
        found = [any(map(str.isalpha, x.as_py() or "")) for x in texts]
        return (
            [self.languages[i] if known else UNKNOWN for i, known in zip(nearest, found)],
            [score if known else 0.0 for score, known in zip(best.tolist(), found)],
            [not known or score < self.least_cosine[i] for i, score, known in zip(nearest, best, found)],
        )


def _sample(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """About so many distinct texts of each language, chosen by a hash of the text."""
    held = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("held"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = labelled.withColumn("chance", chance).where(F.col("text").rlike(r"\p{L}"))
    return rows.join(F.broadcast(held), "lang").where(F.col("chance") * F.col("held") < texts_per_language).select("text", "lang").distinct()


def fit_languages(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS
) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows with a null in either, or without a letter, teach nothing.

    At most about ``texts_per_language`` texts of each language are used, chosen alike at every size.
    One task clusters one language's sample; the driver gets the centroids alone. A model that nothing
    taught finds ``und`` everywhere.
    """
    sample = written(_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"),
                             texts_per_language), "language-sample")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text", row_bytes=4 * FEATURES):
                totals += (trigram_counts(part.column("text")) > 0).sum(axis=0)
                texts += part.num_rows
        places = np.append(np.flatnonzero(totals), FEATURES)
        yield pa.RecordBatch.from_pydict({"place": places, "held": np.append(totals, texts)[places]})

    rows = sample.select("text").mapInArrow(seen, "place long, held long").groupBy("place").agg(F.sum("held"))
    held = np.zeros(FEATURES + 1)
    for place, n in rows.collect():
        held[place] = n
    if not held[-1]:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0), np.zeros(FEATURES, np.float32))
    idf = np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + np.float32(0.1)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        ordered = texts.sort_values("text", kind="stable")["text"]
        vectors = unit_vectors(trigram_counts(pa.array(ordered, pa.string())), idf)
        centres = _clustered(vectors, centroids)
        cosines = vectors @ centres.T
        nearest = cosines.argmax(axis=1)
        own = [cosines[nearest == i, i] for i in range(len(centres))]
        least = [float(np.quantile(c, REJECTED_SHARE)) if len(c) else 1.0 for c in own]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centres), "least": least})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least double")
    rows = sorted(found.collect(), key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(
        [r["lang"] for r in rows],
        np.array([r["centroid"] for r in rows], np.float32),
        np.array([r["least"] for r in rows]),
        idf,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Reads the text only. A null text, or one without a letter, is ``und`` with score 0 and rejected.
    """
    rows = docs.select("doc_id", "text")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", row_bytes=4 * FEATURES):
                languages, scores, rejected = known.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(rejected, pa.bool_())],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
