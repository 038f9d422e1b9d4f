"""Mixing sources to target weights by capped water-filling.

Each source is owed words in proportion to its weight, but at most a number of passes (epochs) over
what it has. What a full source cannot take is shared out among the others by weight, until no
target is above its cap. A source then yields every document a whole number of times, and once more
those that come first in a seeded order, until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.common import ROW, TIMES, marked_rows, numbered, own_columns, written

#: Documents of a source whose words are summed in one task when its order is walked.
DOCS_PER_BUCKET = 20_000
_REPEAT, _ORDER = "repeat of the row", "order of the row"


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column | float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of sources with ``source_size`` and ``weight``.

    Each round gives every open source its share of what is left, and closes those above their cap;
    it ends when none is. The driver sees three sums a round, never the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0  # words per unit of weight; sources whose cap lies below it are full
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        left, weight = sources.agg(
            F.lit(total) - F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight or left / weight <= level * (1 + 1e-12):
            break
        level = left / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the cycle's values dealt over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in cycle))
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(cycle)))))


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    order_column: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document.

    The mix holds ``share`` times the words of all documents. Returns one row per document:
    ``doc_id``, ``source``, ``size`` (words; 0 for a null text), its source's ``source_size`` and
    ``target``, ``copies`` (whole repetitions) and ``taken`` (words, repeats counted). Reruns agree,
    as the order within a source is a hash of ``order_column`` and the seed. Null sources form one source; a
    source without words has target 0 and yields nothing.
    """
    order = F.xxhash64(order_column, F.lit(seed))
    rows = written(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), order.alias("place")), "mix-sizes"
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources = written(cycled_weights(sources, cycle), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = water_fill(sources, share * total, max_epochs)

    epochs = F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0))
    buckets = F.ceil(F.col("docs") / DOCS_PER_BUCKET)
    dealt = (
        rows.join(sources.withColumnRenamed("source", "_source"), F.expr("source <=> _source"))
        .drop("_source")
        .withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * buckets))
    )
    by_bucket = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = by_bucket.select(
        F.col("source").alias("_source"),
        F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
    )
    walk = Window.partitionBy("source", "bucket").orderBy("place", "doc_id")
    walk = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(by_bucket, F.expr("source <=> _source AND bucket = _bucket"))
    middle = F.col("before") + F.sum("size").over(walk) - F.col("size") / 2
    chosen = placed.withColumn("extra", middle < F.col("rest")).drop("_source", "_bucket", "before", "bucket")
    return _settled(written(chosen, "mix-chosen")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _settled(chosen: DataFrame) -> DataFrame:
    """Adds ``copies``, after one document of each source changed sides to bring the total nearer its target."""
    missing = (
        chosen.groupBy("source")
        .agg((F.first("rest") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("missing"))
        .withColumnRenamed("source", "_source")
    )
    change = F.when(F.col("extra"), -F.col("size")).otherwise(F.col("size"))
    error = F.abs(F.col("missing") - change)
    swaps = (
        chosen.join(missing, F.expr("source <=> _source"))
        .where((F.col("rest") > 0) & (error < F.abs("missing")))
        .groupBy("_source")
        .agg(F.min(F.struct(error.alias("error"), "place", "doc_id")).alias("swap"))
        .select("_source", F.col("swap.place").alias("_place"), F.col("swap.doc_id").alias("_doc_id"))
    )
    swapped = chosen.join(swaps, F.expr("source <=> _source AND place = _place AND doc_id <=> _doc_id"), "left")
    extra = F.col("extra") != F.col("_place").isNotNull()
    return swapped.withColumn("copies", F.col("whole") + extra.cast("long"))


def repeat_mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document's row as often as the mix takes it; all columns stay.

    Rows are decided on one by one, whether their ids are null, equal or neither.
    """
    rows = numbered(docs)
    one_by_one = rows.withColumn(_ORDER, F.coalesce("doc_id", ROW)).withColumn("doc_id", F.col(ROW))
    takes = mix_sources(one_by_one, order_column=_ORDER, **settings).where("copies > 0")
    marked = marked_rows(rows, takes.select(F.col("doc_id").alias(ROW), F.col("copies").alias("times")))
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col(TIMES))).alias(_REPEAT)
    return own_columns(marked.select(*rows.columns, repeats).drop(_REPEAT))
