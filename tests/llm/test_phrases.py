"""Phrase mining against counts made by hand; all texts are made up for the tests."""

import collections
import random
import re

import pyarrow as pa

from airledger.llm import phrases


def counts_of(rows):
    """Per language: the words in all, and how often each phrase of up to five words occurs."""
    words, found = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = [x for x in re.split(r"[\x20\x09]+", piece) if x]
            words["und" if lang is None else lang] += len(w)
            for size in range(1, 6):
                found["und" if lang is None else lang].update(" ".join(w[i : i + size]) for i in range(len(w) - size + 1))
    return words, found


def mined(rows, least, best):
    words, counts = counts_of(rows)
    result = []
    for lang, found in counts.items():
        found = {p: c for p, c in found.items() if c >= least}
        scored = []
        for p, a in found.items():
            w = p.split(" ")
            if len(w) < 2 or any(c >= a and len(q) > len(p) and f" {p} " in f" {q} " for q, c in found.items()):
                continue
            cuts = []
            for k in range(1, len(w)):
                left, right = found[" ".join(w[:k])], found[" ".join(w[k:])]
                cuts.append((1000 * a * words[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, p.encode(), (lang, p, a, left, right, words[lang], score)))
        for rank, (*_, (lang, *row)) in enumerate(sorted(scored)[:best], start=1):
            result.append((lang, rank, *row))
    return sorted(result)


def corpus(seed=5):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "É", "straße", "a.b", "x", "Zoo\tzoo", "to", "be"]
    rows = [(None, None), ("en", ""), ("", "to be to be"), ("en", " \n\t. ,")]
    for i in range(120):
        picked = []
        for _ in range(rng.randint(1, 40)):
            picked.append("new York City of the" if rng.random() < 0.2 else rng.choice(vocabulary))
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "  "]).join(picked) + rng.choice(["", "!", "\r\n"])))
    return rows


def test_phrases_match_counts_by_hand(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, best in ((4, 2000), (10, 7)):
        got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=least, best=best).collect())
        assert got == mined(rows, least, best)
        assert got


def test_blocks_do_not_change_the_result(spark):
    rows = corpus(6)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    whole = phrases.mine_phrases(docs, least=5).collect()
    spread = phrases.mine_phrases(docs.repartition(7), least=5).collect()
    assert sorted(whole) == sorted(spread)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 3_000_000_007, 3_000_000_011, 3_000_000_019, 9_000_000_000_037
    found = spark.createDataFrame(
        [("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)], "lang string, phrase string, size int, n long"
    )
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    row = phrases.score_phrases(found.where("size = 2"), found, totals).first()
    assert row["score"] == 1000 * a * n // (left * right)


def test_table_without_frequent_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(empty).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([("en", "a b")], "lang string, text string")).collect() == []


def test_blocks_are_stored_as_bytes_and_read_back_whole(spark):
    """An array's numbers and strings would pass through Spark one by one, which took most of the time."""
    docs = spark.createDataFrame([("en", "to be É. to"), ("en", "be be")], "lang string, text string").coalesce(1)
    relation = phrases.word_places(docs)
    assert {kind for name, kind in relation.dtypes if name in ("places", "phrases", "counts")} == {"binary"}
    block = phrases.Block(relation.toArrow().to_batches()[0], 0)
    assert block.phrases.to_pylist() == ["to", "be", "É"]
    assert block.counts.tolist() == [2, 3, 1]
    assert block.places.tolist() == [0, 1, 2, -1, 0, -1, 1, 1, -1]


def test_a_task_counts_a_phrase_once_for_all_its_blocks(spark, monkeypatch):
    """Every block has the frequent phrases, so sums of blocks would be many times as many as the phrases."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 1)
    batches = pa.table({"lang": ["en"] * 40, "text": ["to be", "be É"] * 20}).to_batches(max_chunksize=1)
    taken = {}

    class Rows:
        """Stands in for a table to run what each task does."""

        def __init__(self, rows):
            self.rows = rows

        def drop(self, *columns):
            return Rows([b.select([c for c in b.schema.names if c not in columns]) for b in self.rows])

        def repartition(self, *columns):
            taken["sums"] = self.rows
            return self

        def mapInArrow(self, over, schema):
            return Rows(list(over(iter(self.rows))))

    relation = phrases.word_places(Rows(batches))
    assert len(relation.rows) == 40
    counted = phrases.count_phrases(relation, None, 30).rows
    assert [r for b in counted for r in b.to_pylist()] == [{"lang": "en", "phrase": "be", "n": 40}]
    assert len(taken["sums"]) <= 3


def test_counts_do_not_depend_on_how_many_a_task_holds(spark, monkeypatch):
    rows = corpus(7)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    monkeypatch.setattr(phrases, "COUNTED", 5)
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs, least=4).collect()) == mined(rows, 4, 2000)
