"""Corpus operators on tables that are empty, repeat ids or use the operators' own column names; all texts are made up."""

import pathlib
import random
import time

from pyspark.sql import functions as F

from airledger.llm import common, exact_dedup, language_id, mixing, near_dedup, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, _row long, _copies string, _repeat string"


def test_rows_without_ids_are_mixed_one_by_one(spark):
    rows = [(None if i % 2 else 7, f"w{i} " * (i % 9 + 1), "en", "abc"[i % 3], i, "own", "column") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.repeat_mixed(docs)
    assert mixed.columns == docs.columns
    words = F.sum(F.size(F.split(F.trim("text"), " ")))
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(words.alias("n")).collect()}
    targets = {r["source"]: r["target"] for r in mixing.mix_sources(docs.withColumn("doc_id", F.col("_row"))).collect()}
    assert all(abs(got[s] - targets[s]) <= 9 for s in "abc")
    assert mixed.groupBy("_row").count().agg(F.max("count")).first()[0] <= 2


def test_filters_keep_columns_with_names_of_their_own(spark):
    rows = [(i // 2, "one two three four five six", "en", "a", i, "own", "column") for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for kept in (exact_dedup.drop_exact_duplicates(docs), near_dedup.drop_near_duplicates(docs)):
        assert kept.columns == docs.columns
        (row,) = kept.collect()
        assert row["_row"] in range(6) and row["_copies"] == "own"


def test_numbered_copies_of_texts_are_packed_tightly(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=300))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def size(table):
        return sum(pathlib.Path(name.removeprefix("file:")).stat().st_size for name in table.inputFiles())

    numbered = common.numbered(docs)
    assert sorted(tuple(r) for r in common.own_columns(numbered).select("doc_id", "text").collect()) == rows
    assert size(numbered) < 0.8 * size(common.written(docs, "plain-rows"))


def test_languages_of_signs_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "½ ² ①", "fr"), (2, "été", "fr"), (3, None, "fr")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()} == {1: "und", 2: "fr", 3: "und"}
    untaught = language_id.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, untaught).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), untaught).collect() == []


def test_token_starts_are_looked_for_once(spark):
    started = time.monotonic()
    assert secret_scan.find_secrets("eyJ" * 200_000) == []
    assert time.monotonic() - started < 5
    token = ".".join(["eyJhbGciOiJI", "eyJzdWIiOiIx", "c2lnbmF0dXJl"])  # made up
    assert [s[0] for s in secret_scan.find_secrets(f"x {token} y")] == [2]
