"""Fingerprints and their likeness against plain sets; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from airledger.llm import spot_signatures as spots


def chains(text):
    """The content words after each anchor, by a plain walk over the words."""
    cleaned = "".join(c if c.isalnum() else " " for c in (text or "").lower())
    words = [w for w in cleaned.split() if w not in spots.FUNCTION_WORDS]
    found = set()
    anchored = any(w in spots.ANCHORS for w in words)
    for i, w in enumerate(words):
        if w in spots.ANCHORS or not anchored:
            follow = [x for x in words[i + anchored :] if x not in spots.ANCHORS][:3]
            if follow:
                found.add(tuple(follow))
    return found or {text or ""}


def prose(rng, n):
    return [rng.choice(["the", "is", "of", "der", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(300)}" for _ in range(n)]


def texts(seed=1):
    rng = random.Random(seed)
    found = [None, "", "!!", "the the", "of", "no anchor here but words", "No anchor here, but words", "the End", "ÉTÉ est l'Été"]
    for n in (5, 40, 90, 200):
        words = prose(rng, n)
        found += [" ".join(words), " ".join(words), ", ".join(words).upper()]
        for _ in range(6):
            changed = list(words)
            for _ in range(max(1, n // rng.choice([10, 30, 60]))):
                changed[rng.randrange(n)] = f"new{rng.randrange(99)}"
            found.append(" ".join(changed))
    return found


def test_sets_and_likeness(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = docs.select("doc_id", spots.signatures(F.col("text")).alias("s")).withColumn("print", spots.fingerprint(F.col("s")))
    got = {r["doc_id"]: r for r in sets.collect()}
    want = {i: chains(t) for i, t in rows}
    assert {i: len(r["s"]) for i, r in got.items()} == {i: len(s) for i, s in want.items()}
    for r in got.values():
        assert r["s"] == sorted(r["s"]) and len(r["print"]) == 16 * len(r["s"])
    pairs = sets.alias("x").join(sets.alias("y"), F.expr("x.doc_id < y.doc_id AND (x.doc_id + y.doc_id) % 3 = 0"))
    for r in pairs.select("x.doc_id", F.col("y.doc_id").alias("other"), spots.likeness(F.col("x.s"), F.col("y.s")).alias("like")).collect():
        a, b = want[r["doc_id"]], want[r["other"]]
        assert abs(r["like"] - len(a & b) / len(a | b)) < 1e-12


def test_groups_match_comparing_everyone(spark):
    rows = list(enumerate(texts(2) + texts(3)))
    sets = {i: chains(t) for i, t in rows}
    for percent in (80, 60):
        group = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = min(group[a], group[b])
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        signed = docs.select("doc_id", spots.signatures(F.col("text")).alias("signatures"))
        found = {r["doc_id"]: r["group_id"] for r in spots.similar_documents(signed, percent).collect()}
        assert found == group
        assert len(set(group.values())) < len(group) - 10


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, signatures array<long>")
    assert spots.similar_documents(docs).collect() == []
