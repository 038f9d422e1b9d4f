"""Document fingerprints from what follows common words, and documents whose fingerprints are alike.

Wherever a very common word stands, the next few content words make a signature. Prose is full of such
places, navigation and other boilerplate is not, so a text's signatures stand for its prose. The sorted
set of their hashes is the fingerprint; two are as alike as their sets (Jaccard).

To find all fingerprints of a likeness, sets are partitioned by length: sets whose lengths differ too
much cannot reach it, so each meets only its own partition and the next. Within one, sets meet where
they share one of their first few signatures. All column expressions are Spark's own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import written
from airledger.llm.components import connected_components

# Words that signatures follow: common articles and verb forms of English, French, German and Spanish.
ANCHORS = ("the", "is", "that", "la", "le", "est", "un", "der", "ist", "das", "el", "es")
# Other common words of these languages, which are no content words either.
FUNCTION_WORDS = (
    "of", "and", "to", "a", "in", "it", "for", "was", "on", "with", "as", "be", "by", "this", "are", "at", "from",
    "de", "et", "les", "des", "en", "du", "une", "que", "pour", "par", "qui", "dans", "avec", "sur", "pas", "au",
    "die", "und", "den", "von", "zu", "mit", "sich", "auf", "für", "im", "nicht", "dem", "ein", "eine", "als",
    "y", "los", "se", "del", "las", "por", "con", "no", "su", "una", "para", "al", "lo",
)
#: Content words in a signature.
CHAIN = 3
#: Groups that signatures are counted in, and how many times the mean makes a group's signatures common.
COUNTERS, COMMON = 1 << 16, 50


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of a text's signatures as hashes; never empty.

    A text without any anchor has a signature at each content word; one without content words has its
    whole self as its one signature. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.isin(*FUNCTION_WORDS))

    def of(words: Column, content: Column) -> Column:
        marks = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull())
        # So many content words stand before the j-th anchor, at place i.
        starts = F.transform(marks, lambda i, j: i - j)
        starts = F.when(F.size(words) > F.size(content), starts).otherwise(F.sequence(F.lit(0), F.size(content)))
        starts = F.filter(starts, lambda i: i < F.size(content))
        found = F.transform(starts, lambda i: F.xxhash64(F.slice(content, i + 1, chain)))
        return F.array_sort(F.array_distinct(found))

    content = lambda words: F.filter(words, lambda w: ~w.isin(*anchors))
    found = _let(words, lambda words: _let(content(words), lambda content: of(words, content)))
    return _let(found, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(signatures: Column) -> Column:
    """The set as text: 16 hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of two sets' signatures that both have, from 0 to 1."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def length_partition(size: Column, percent: int) -> Column:
    """Sets of the likeness lie in the same partition or in neighbouring ones."""
    return F.floor(F.log(size) / math.log(100 / percent)).cast("int")


def _parity(signatures: str) -> Column:
    """For each of 256 groups of signatures, whether the set holds an odd number of it."""

    def word(k: int) -> Column:
        held = F.filter(signatures, lambda s: F.shiftright(s, 6).bitwiseAND(F.lit(3)) == k)
        bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(held, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(bit(s)))

    return F.array(*(word(k) for k in range(4)))


def _may_be_alike(x: str, y: str, percent: int) -> str:
    """Whether two sets can reach the likeness, by their sizes and parities.

    Every group whose parity differs holds a signature that only one of the sets has.
    """
    apart = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(4))
    return f"""100 * least({x}.size, {y}.size) >= {percent} * greatest({x}.size, {y}.size)
        AND {100 + percent} * ({apart}) <= {100 - percent} * ({x}.size + {y}.size)"""


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of which at least ``percent`` % of all signatures are common to both."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("signatures").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("signatures").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Where sets meet: ``bucket``, ``doc_id`` and how many the bucket ``held``, for those of two and more.

    Of two sets that are alike, one of the first few signatures of each is common to both, in any order
    that all sets follow. Signatures of very many documents come last in it.
    """
    group = lambda s: F.pmod(s, F.lit(COUNTERS))
    counts = sets.select(F.explode("signatures").alias("s")).groupBy(group(F.col("s")).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "signature-groups")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    # At most COUNTERS / COMMON groups can lie that far above the mean.
    common = [row["g"] for row in counts.where(F.col("n") > COMMON * max(1.0, mean)).collect()]
    size = F.size("signatures")
    rare = F.filter("signatures", lambda s: ~group(s).isin(common)) if common else F.col("signatures")
    rest = F.filter("signatures", lambda s: group(s).isin(common)) if common else F.array().cast("array<bigint>")
    first = F.slice(F.concat(rare, rest), F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    part = length_partition(size, percent)
    places = sets.select("doc_id", F.explode(F.array(part, part + 1)).alias("part"), first.alias("first"))
    places = places.select("doc_id", "part", F.explode("first").alias("s"))
    places = places.select("doc_id", F.xxhash64("part", "s").alias("bucket"))
    who = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"who_{seed}") for seed in (0, 1)]
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"), *who).where("held > 1")
    # Close copies meet in many buckets; of buckets with the same members, one does.
    shared = shared.groupBy("held", "who_0", "who_1").agg(F.min("bucket").alias("bucket")).select("bucket", "held")
    return places.join(shared, "bucket")


def similar_documents(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose fingerprints are at least ``percent`` % alike, directly or through others.

    ``sets`` has ``doc_id`` and ``signatures``. Returns one row per document: ``doc_id`` and ``group_id``, the
    smallest id of its group. Equal sets are one class, whatever their number. Classes that meet are
    compared with the one that met most others, and those left outside its group with all they met.
    """
    keyed = sets.select("doc_id", "signatures", F.sha2(fingerprint(F.col("signatures")), 256).alias("digest"))
    keyed = written(keyed, "signature-sets")
    classes = keyed.groupBy("digest").agg(F.min(F.struct("doc_id", "signatures")).alias("first"))
    classes = written(classes.select("digest", "first.doc_id", "first.signatures"), "signature-classes")
    chosen = classes.select("doc_id", "signatures")
    meetings = written(_meetings(chosen, percent), "signature-meetings")

    # The set that meets most others has the best chance of being what the others were copied from.
    met = meetings.groupBy("doc_id").agg(F.sum("held").alias("met"))
    nodes = chosen.select("doc_id", F.size("signatures").alias("size"), _parity("signatures").alias("parity"))
    nodes = written(nodes.join(met, "doc_id"), "signature-nodes")
    leaders = meetings.join(nodes.select("doc_id", "met"), "doc_id").groupBy("bucket")
    leaders = written(leaders.agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("leader")), "leaders")

    first = meetings.join(leaders, "bucket").where("doc_id <> leader").select("doc_id", "leader").distinct()
    first = first.join(nodes.alias("x"), "doc_id").join(
        nodes.alias("y"), F.expr(f"leader = y.doc_id AND {_may_be_alike('x', 'y', percent)}")
    )
    links = written(alike(first.selectExpr("x.doc_id AS a", "leader AS b"), chosen, percent), "first-alike")
    groups = connected_components(links)
    grouped = meetings.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("group_id")
    )
    mains = grouped.join(leaders.withColumnRenamed("leader", "doc_id"), ["bucket", "doc_id"])
    mains = mains.select("bucket", F.col("doc_id").alias("leader"), F.col("group_id").alias("main"))
    grouped = written(grouped.join(mains, "bucket"), "grouped-meetings")
    unsettled = grouped.where("group_id <> main").select("bucket").distinct()
    grouped = grouped.join(unsettled, "bucket", "left_semi").join(nodes.drop("met"), "doc_id")
    outside = grouped.where("group_id <> main").alias("x")
    others = f"""x.bucket = y.bucket AND x.group_id <> y.group_id AND y.doc_id <> y.leader
        AND (y.group_id = y.main OR x.doc_id < y.doc_id) AND {_may_be_alike("x", "y", percent)}"""
    second = outside.join(grouped.alias("y"), F.expr(others)).selectExpr("x.doc_id AS a", "y.doc_id AS b").distinct()
    more = written(alike(second, chosen, percent), "second-alike")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    members = keyed.select("doc_id", "digest").join(classes.select("digest", F.col("doc_id").alias("class_id")), "digest")
    found = members.join(groups, F.col("class_id") == F.col("node"), "left")
    return found.select("doc_id", F.coalesce("component_id", "class_id").alias("group_id"))
