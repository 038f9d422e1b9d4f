"""Phrases whose words stand together far more often than their parts would lead one to expect.

Set-oriented mining: the relation of a length says at which places of the corpus each of its phrases
starts. It is written in order of piece and place, so that one pass merges it with itself: phrases at
adjacent places of a piece overlap in all but one word and make a phrase of the next length. Groups of
equal phrases are counted, and only the places of frequent ones go into the next relation.

A stored row holds many places (a block) as a few byte strings, which Spark moves whole instead of
number by number. Each block groups its own places before anything is shuffled. Which groups are frequent is passed back to the blocks as a bit table of fixed size. It may
let a rare phrase through, never the reverse, and the counts of what got through are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.anchors import SpanHashes
from airledger.llm.common import ASCII_LOWER, slices, utf8, written
from airledger.llm.key_table import key_bits, key_table, may_hold
from airledger.llm.shingles import mixed

#: Words whose places are grouped together before they are shuffled; bounds a task's memory.
BLOCK_WORDS = 250_000
#: Shares of a language that are counted and ranked apart before their best phrases meet.
SALTS = 64
#: Phrases whose counts a task sums up at a time.
COUNTED = 300_000

#: Settings that say how many rows Spark holds at a time when it reads a table and when it hands rows to Python.
_BATCH_ROWS = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")

_SPACE, _BREAK = 32, 10
_NOTHING, _BLANK, _LINE_END = (pa.scalar(x, pa.large_string()) for x in ("", " ", "\n"))
_KIND = np.frombuffer(ASCII_LOWER, np.uint8).copy()
_KIND[9] = _SPACE
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _BREAK

#: Places and counts are 4-byte numbers, phrases end in a line feed, ``words`` is the sum of the counts.
RELATION = "lang string, places binary, phrases binary, counts binary, words long"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, A-Z as a-z, and the number of the piece that each belongs to."""
    data, _ = utf8(pc.binary_join_element_wise(texts.cast(pa.large_string()), _NOTHING, _LINE_END))
    data = _KIND[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != _SPACE) & (data != _BREAK)
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    letters = data[inside[1:-1] == 1]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(np.flatnonzero(data == _BREAK), starts)


def _row(lang: str, places: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    lines, _ = utf8(pc.binary_join_element_wise(phrases.cast(pa.large_string()), _NOTHING, _LINE_END))
    columns = {"places": places.astype(np.int32), "phrases": lines, "counts": counts.astype(np.int32)}
    stored = {name: [values.tobytes()] for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"lang": [lang], **stored, "words": [int(counts.sum())]})


def _phrases(lines: np.ndarray) -> pa.Array:
    """The strings whose bytes each end in a line feed."""
    inside = lines != _BREAK
    ends = np.flatnonzero(~inside)
    offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(lines[inside])])


def _word_block(lang: str, parts: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
    found = pa.chunked_array([words for words, _ in parts], pa.large_string()).combine_chunks().dictionary_encode()
    codes = found.indices.to_numpy()
    breaks = np.concatenate([np.append(np.diff(piece) != 0, True) if len(piece) else piece.astype(bool) for _, piece in parts])
    # Each piece is followed by an empty place, so that words of two pieces are never adjacent.
    places = np.full(len(codes) + int(breaks.sum()), -1, np.int32)
    places[np.arange(len(codes)) + np.cumsum(breaks) - breaks] = codes
    return _row(lang, places, found.dictionary, np.bincount(codes, minlength=len(found.dictionary)))


def word_places(rows: DataFrame) -> DataFrame:
    """The relation of single words of ``rows`` (``lang``, ``text``); each block is of one language."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    words, piece = split_words(part.column("text").filter(pc.equal(part.column("lang"), lang)))
                    held.setdefault(lang, []).append((words, piece))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield from (_word_block(*block) for block in held.items())
                    held, size = {}, 0
        yield from (_word_block(*block) for block in held.items())

    return rows.mapInArrow(over, RELATION)


def _numbers(batch: pa.RecordBatch, column: str, i: int, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(batch.column(column)[i].as_buffer(), kind)


class Block:
    """One stored row of a relation, with a number for each phrase that all blocks agree on."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        self.lang = batch.column("lang")[i].as_py()
        self.places = _numbers(batch, "places", i) if "places" in batch.schema.names else None
        self.phrases = _phrases(_numbers(batch, "phrases", i, np.uint8))
        self.counts = _numbers(batch, "counts", i)
        data, at = utf8(self.phrases)
        language = np.frombuffer(self.lang.encode().ljust(1, b"\0"), np.uint8)
        seed = SpanHashes(language).of(np.array([0]), np.array([len(language)]))
        self.keys = mixed(SpanHashes(data).of(at[:-1], at[1:]) + seed)

    def keep(self, frequent: np.ndarray | None) -> None:
        """Empties the places of phrases that the table of frequent ones rules out."""
        if frequent is not None and len(self.keys):
            known = may_hold(frequent, self.keys)
            self.places = np.where((self.places >= 0) & known[self.places], self.places, -1)

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places with a phrase and one at the next place: where, which group, the groups' pairs and keys."""
        at = np.flatnonzero((self.places[:-1] >= 0) & (self.places[1:] >= 0))
        pairs = self.places[at].astype(np.int64) * len(self.keys) + self.places[at + 1]
        pairs, group = np.unique(pairs, return_inverse=True)
        first, second = np.divmod(pairs, max(1, len(self.keys)))
        keys = mixed(self.keys[first] * np.uint64(0x9E3779B97F4A7C15) + self.keys[second])
        return at, group, np.stack([first, second]), keys


def _written_from_blocks(df: DataFrame, name: str, rows: int = 4) -> DataFrame:
    """Writes what comes out of a relation while Spark holds few of its ``rows`` at a time.

    Each row is a whole block, so the usual thousands of rows would be all that a task reads.
    """
    conf = df.sparkSession.conf
    before = {setting: conf.get(setting) for setting in _BATCH_ROWS}
    try:
        for setting in _BATCH_ROWS:
            conf.set(setting, rows)
        return written(df, name)
    finally:
        for setting, value in before.items():
            conf.set(setting, value)


def _over_blocks(relation: DataFrame, found, schema: str) -> DataFrame:
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield found(Block(batch, i))

    return relation.mapInArrow(over, schema)


def frequent_groups(groups: DataFrame, least: int) -> np.ndarray:
    """The table of groups (``key``, ``n``) that reach ``least``."""
    frequent = groups.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return key_table(_written_from_blocks(key_bits(frequent), "frequent-groups"))


def _word_groups(relation: DataFrame) -> DataFrame:
    def groups(block: Block) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": block.keys.view(np.int64), "n": block.counts.astype(np.int64)})

    return _over_blocks(relation.drop("places"), groups, "key long, n long")


def _longer_groups(relation: DataFrame, frequent: np.ndarray | None) -> DataFrame:
    def groups(block: Block) -> pa.RecordBatch:
        block.keep(frequent)
        _, group, _, keys = block.merged()
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": np.bincount(group, minlength=len(keys))})

    return _over_blocks(relation, groups, "key long, n long")


def longer_places(relation: DataFrame, frequent: np.ndarray | None, longer: np.ndarray) -> DataFrame:
    """The relation of phrases one word longer whose groups are in the table ``longer``."""

    def extended(block: Block) -> pa.RecordBatch:
        block.keep(frequent)
        at, group, (first, second), keys = block.merged()
        kept = may_hold(longer, keys)
        number = np.where(kept, np.cumsum(kept) - 1, -1)[group]
        places = np.full(len(block.places), -1, np.int32)
        places[at] = number
        last = pc.replace_substring_regex(block.phrases.take(pa.array(second[kept])), "^.* ", "")
        phrases = pc.binary_join_element_wise(block.phrases.take(pa.array(first[kept])), last, _BLANK)
        return _row(block.lang, places, phrases, np.bincount(number[number >= 0], minlength=len(phrases)))

    return _over_blocks(relation, extended, RELATION)


class Counts:
    """Running counts of phrases, summed whenever as many have come in as there were."""

    def __init__(self):
        self.parts: list[pa.Table] = []
        self.size = self.summed = 0

    def add(self, **columns: pa.Array) -> None:
        """Adds the columns ``lang``, ``share``, ``phrase`` and ``n``."""
        self.parts.append(pa.table(columns))
        self.size += len(columns["n"])
        if self.size >= 2 * self.summed + COUNTED:
            self.total()

    def total(self) -> pa.Table:
        """One row for each phrase of a language."""
        found = pa.concat_tables(self.parts).group_by(["lang", "share", "phrase"]).aggregate([("n", "sum")])
        found = found.rename_columns({"n_sum": "n"}).select(["lang", "share", "phrase", "n"])
        self.parts, self.size, self.summed = [found], len(found), len(found)
        return found


def _shares(found: pa.Table) -> Iterator[pa.RecordBatch]:
    """The counts as one row for each share of a language, with its phrases and numbers as byte strings."""
    found = found.sort_by([("lang", "ascending"), ("share", "ascending")]).combine_chunks()
    share = found["share"].to_numpy()
    lang = found["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    turns = np.flatnonzero((np.diff(share) != 0) | (np.diff(lang) != 0)) + 1
    for start, stop in zip([0, *turns], [*turns, len(found)]):
        part = found.slice(start, stop - start)
        lines, _ = utf8(pc.binary_join_element_wise(part["phrase"].combine_chunks(), _NOTHING, _LINE_END))
        yield pa.RecordBatch.from_pydict({
            "lang": [part["lang"][0].as_py()], "share": [int(share[start])],
            "phrases": [lines.tobytes()], "counts": [part["n"].to_numpy().tobytes()],
        })


def count_phrases(relation: DataFrame, frequent: np.ndarray | None, least: int) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``n``) of the phrases that reach ``least``.

    A frequent phrase is in nearly every block. Each task sums the counts of its blocks, so that a phrase
    leaves it once and not once for each block, and the sums of a share of the phrases meet in one task,
    which takes them in one by one.
    """

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counts()
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch, i)
                kept = np.ones(len(block.keys), bool) if frequent is None else may_hold(frequent, block.keys)
                share = (block.keys[kept] >> np.uint64(32)).astype(np.int64) % SALTS
                if len(share):
                    held.add(lang=pa.array([block.lang] * len(share), pa.string()), share=pa.array(share),
                             phrase=block.phrases.filter(pa.array(kept)), n=pa.array(block.counts[kept].astype(np.int64)))
                if held.summed >= COUNTED:  # the task has more phrases than it should hold
                    yield from _shares(held.total())
                    held = Counts()
        if held.parts:
            yield from _shares(held.total())

    def in_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counts()
        for batch in batches:
            for i in range(batch.num_rows):
                phrases, n = _phrases(_numbers(batch, "phrases", i, np.uint8)), _numbers(batch, "counts", i, np.int64)
                same = {c: pa.array([batch.column(c)[i].as_py()] * len(n), kind) for c, kind in (("lang", pa.string()), ("share", pa.int64()))}
                held.add(**same, phrase=phrases, n=pa.array(n))
        if held.parts:
            found = held.total()
            found = found.filter(pc.greater_equal(found["n"], least)).select(["lang", "phrase", "n"])
            yield from found.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).to_batches()

    sums = relation.drop("places").mapInArrow(in_blocks, "lang string, share long, phrases binary, counts binary")
    return sums.repartition("lang", "share").mapInArrow(in_shares, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, most_words: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``most_words`` words found ``least`` times in a language, and all words per language.

    Returns (``lang``, ``phrase``, ``size``, ``n``) and (``lang``, ``n``).
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    relation = written(word_places(rows), "word-places")
    totals = written(relation.groupBy("lang").agg(F.sum("words").alias("n")), "words-by-language")
    frequent = frequent_groups(_word_groups(relation), least)
    found = None
    for size in range(1, most_words + 1):
        if size > 1:
            longer = frequent_groups(_longer_groups(relation, frequent), least)
            relation = _written_from_blocks(longer_places(relation, frequent, longer), f"phrase-places-{size}")
            frequent = None
        counted = _written_from_blocks(count_phrases(relation, frequent, least), f"phrases-{size}").withColumn("size", F.lit(size))
        found = counted if found is None else found.unionByName(counted)
        if counted.isEmpty():
            break
    return found.select("lang", "phrase", "size", "n"), totals


def without_parts(found: DataFrame) -> DataFrame:
    """Phrases of two words and more, but for those that only occur inside one longer phrase.

    A phrase inside a much longer one of equal count is also inside one that has a single word more.
    """
    start = F.expr("substring_index(phrase, ' ', size - 1)")
    end = F.expr("substring_index(phrase, ' ', 1 - size)")
    parts = found.where("size > 2").select("lang", F.explode(F.array(start, end)).alias("phrase"), "n")
    parts = parts.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    joined = found.where("size > 1").join(parts, ["lang", "phrase"], "left")
    return joined.where("inside IS NULL OR inside < n").drop("inside")


def score_phrases(phrases: DataFrame, found: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds the score of each phrase's weakest cut, with the counts ``l`` and ``r`` of its two parts.

    The score is 1000 times the ratio of the phrase's count to what its parts would give by chance,
    rounded down. Decimals of 38 digits keep it exact.
    """
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cut = cut.withColumn("start", F.expr("substring_index(phrase, ' ', cut)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(start) + 2)"))
    left = found.select("lang", F.col("phrase").alias("start"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    parts = cut.join(left, ["lang", "start"]).join(right, ["lang", "rest"]).join(totals, "lang")
    score = F.expr(
        "(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)))"
        " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
    )
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n"))
    return parts.groupBy("lang", "phrase", "a").agg(weakest.alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.n", "w.score")


def mine_phrases(docs: DataFrame, most_words: int = 5, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much their words attract each other.

    Words are runs of anything but space and tab, A-Z as a-z, inside pieces that end at ``.,;:!?`` and
    line ends. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l``, ``r`` (those of
    its parts at the weakest cut), ``n`` (all words of the language) and ``score``. Ties go to the more
    frequent phrase, then to the first in byte order. A null language is ``und``; a null or empty text
    has no words, and a table without frequent phrases gives no rows.
    """
    found, totals = frequent_phrases(docs, most_words, least)
    scored = score_phrases(without_parts(found), found, totals)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rank = F.row_number()
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    near_best = scored.withColumn("rank", rank.over(shares)).where(F.col("rank") <= best)
    ranked = near_best.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
