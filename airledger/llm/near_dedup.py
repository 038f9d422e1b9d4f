"""Near-duplicate documents by MinHash sketches, confirmed on the full shingle sets.

Sketching follows the fast similarity sketch: in each round every shingle is thrown into one random
bin, and a bin keeps the smallest throw of the first round that reaches it; after as many rounds as
there are bins, each later round throws at one given bin, so every bin fills. The share of bins on
which two sketches agree estimates the sets' similarity with the concentration of independent bins,
at about the cost of a single round.

Documents with equal sets are one class. Classes that agree on all rows of a band meet in a bucket.
There each is compared with the bucket's most connected member, and those left over with everyone
in the bucket outside their own component, so no pair inside a group of near copies is formed that
could not add a link. Parity bits of the full sets rule out most pairs just short of the similarity
before their sets are fetched. A pair counts only after its full sets were compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import ROW, id_and_text, keep_rows, numbered, one_of_each, slices, written
from airledger.llm.components import connected_components
from airledger.llm.shingles import mixed, shingle_sets

#: Bins of a sketch; a power of two, so that a throw's top bits name its bin.
BINS = 256
#: Bands times rows: two sets of similarity 0.8 miss each other in every band once in 350,000 pairs.
BANDS, ROWS = 42, 6
#: Sketches' single bits may differ in so many bins (of 256) before a pair of similarity 0.8 is ruled out:
#: 26 are expected, and 52 lie 5.5 deviations beyond.
MOST_DIFFERENT = 52
#: Parity bits of a set: whether an odd number of its shingles falls on each. Every shingle that only one of
#: two sets holds turns one bit, so the sets differ in at least as many shingles as bits.
PARITY_BITS = 1024

SKETCH = "doc_id long, n_shingles long, set_digest binary, bands array<long>, bits array<long>, parity array<long>"


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One number per bin; sets of similarity s agree on about the share s of the bins."""
    shift = np.uint64(64 - (bins.bit_length() - 1))
    filled = np.zeros(bins, bool)
    kept = np.zeros(bins, np.uint64)
    for i in range(2 * bins):
        thrown = mixed(shingles ^ np.uint64(0xA0761D6478BD642F * (i + 1) % 2**64))
        if i < bins:
            thrown.sort()
            at = (thrown >> shift).astype(np.int64)
            first = np.ones(len(at), bool)
            first[1:] = at[1:] != at[:-1]
            at, thrown = at[first], thrown[first]
            new = ~filled[at]
            kept[at[new]] = mixed(thrown[new] + np.uint64(i))
            filled[at] = True
        elif not filled[i - bins]:
            kept[i - bins] = mixed(thrown.min(keepdims=True) + np.uint64(i))[0]
            filled[i - bins] = True
        if filled.all():
            break
    return kept


def _band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    grid = coordinates[: bands * rows].reshape(bands, rows)
    for r in range(rows):
        keys = mixed(keys * np.uint64(31) + grid[:, r])
    return keys.view(np.int64)


def _single_bits(coordinates: np.ndarray) -> np.ndarray:
    return np.packbits((coordinates & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    held = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def sketch_documents(rows: DataFrame, width: int) -> DataFrame:
    """Set size, set digest, band keys, single-bit sketch and parity bits of each document's shingles."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, bands, bits, parity = [], [], [], [], []
                for shingles in shingle_sets(part.column("text"), width):
                    coordinates = sketch(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(None if coordinates is None else _band_keys(coordinates, BANDS, ROWS))
                    bits.append(None if coordinates is None else _single_bits(coordinates))
                    parity.append(None if coordinates is None else _parity(shingles))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, longs), pa.array(bits, longs), pa.array(parity, longs)],
                    ["doc_id", "n_shingles", "set_digest", "bands", "bits", "parity"],
                )

    return rows.mapInArrow(sketched, SKETCH)


def _full_sets(rows: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "shingles"])

    return rows.mapInArrow(sets, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have at least ``percent`` % of their union in common."""
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int(np.count_nonzero(y[place] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(linked, "a long, b long")


def _may_link(x: str, y: str, percent: int) -> str:
    """Whether two classes can reach the similarity, by their sizes, single-bit sketches and parity bits."""

    def differ(bits: str, n: int) -> str:
        return "(" + " + ".join(f"bit_count({x}.{bits}[{i}] ^ {y}.{bits}[{i}])" for i in range(n // 64)) + ")"

    apart = f"{100 + percent} * {differ('parity', PARITY_BITS)} <= {100 - percent} * ({x}.n_shingles + {y}.n_shingles)"
    sizes = f"100 * least({x}.n_shingles, {y}.n_shingles) >= {percent} * greatest({x}.n_shingles, {y}.n_shingles)"
    return f"{sizes} AND {differ('bits', BINS)} <= {MOST_DIFFERENT} AND {apart}"


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: its group of near duplicates and whether it is the one that stays.

    Two documents are linked if their sets of ``width``-word shingles (A-Z as a-z) share at least
    ``percent`` % of their union; a group is everything that links connect. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``. A document with
    fewer words has one shingle; one without words, or with a null text, is a group of its own. Rows
    that repeat an id are copies of one document. The bands are laid out for 80 % and more.
    """
    rows = id_and_text(docs, id_column, text_column)
    sketches = written(sketch_documents(rows, width), "sketches")

    classes = sketches.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("class_id"))
    members = sketches.drop("bands", "bits", "parity").join(classes, "set_digest", "left")
    members = members.withColumn("class_id", F.coalesce("class_id", "doc_id")).drop("set_digest")
    chosen = sketches.alias("s").join(
        classes.alias("c"), F.expr("s.set_digest = c.set_digest AND s.doc_id = c.class_id"), "left_semi"
    )
    chosen = chosen.dropDuplicates(["doc_id"])

    keys = chosen.select("doc_id", F.explode("bands").alias("bucket"))
    who = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"who_{seed}") for seed in (0, 1)]
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"), *who).where("held > 1")
    # Close copies meet in most bands; of buckets with the same members, one does.
    shared = shared.groupBy("held", "who_0", "who_1").agg(F.min("bucket").alias("bucket")).select("bucket", "held")
    meeting = written(keys.join(shared, "bucket"), "buckets")
    # The member that meets most others has the best chance of being what the others were copied from.
    met = meeting.groupBy("doc_id").agg(F.sum("held").alias("met"))
    nodes = written(chosen.select("doc_id", "n_shingles", "bits", "parity").join(met, "doc_id"), "bucket-members")
    sets = written(_full_sets(rows.join(nodes, "doc_id", "left_semi"), width), "full-sets").dropDuplicates(["doc_id"])

    ranked = meeting.join(nodes.select("doc_id", "met"), "doc_id")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("leader"))
    leaders = written(leaders, "leaders")
    first = meeting.join(leaders, "bucket").where("doc_id <> leader").select("doc_id", "leader").distinct()
    first = (
        first.join(nodes.alias("x"), "doc_id")
        .join(nodes.alias("y"), F.expr(f"leader = y.doc_id AND {_may_link('x', 'y', percent)}"))
        .select(F.col("x.doc_id").alias("a"), F.col("leader").alias("b"))
    )
    links = written(confirmed(first, sets, percent), "first-links")
    groups = connected_components(links)

    grouped = meeting.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    mains = grouped.join(leaders.withColumnRenamed("leader", "doc_id"), ["bucket", "doc_id"])
    mains = mains.select("bucket", F.col("doc_id").alias("leader"), F.col("component_id").alias("main"))
    grouped = written(grouped.join(mains, "bucket"), "grouped-buckets")
    unsettled = grouped.where("component_id <> main").select("bucket").distinct()
    grouped = grouped.join(unsettled, "bucket", "left_semi").join(nodes.drop("met"), "doc_id")
    outside = grouped.where("component_id <> main").alias("x")
    # Two outsiders meet twice; the smaller id asks. The leader has been compared with everyone.
    others = f"""x.bucket = y.bucket AND x.component_id <> y.component_id AND y.doc_id <> y.leader
        AND (y.component_id = y.main OR x.doc_id < y.doc_id) AND {_may_link("x", "y", percent)}"""
    second = outside.join(grouped.alias("y"), F.expr(others)).selectExpr("x.doc_id AS a", "y.doc_id AS b").distinct()
    more = written(confirmed(second, sets, percent), "second-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    found = members.join(groups, F.col("class_id") == F.col("node"), "left")
    component = F.coalesce("component_id", "class_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates; all columns stay."""
    rows = numbered(docs)
    return keep_rows(rows, one_of_each(rows, near_duplicates(rows, id_column=ROW), "component_id"))
