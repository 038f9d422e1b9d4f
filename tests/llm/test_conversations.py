"""Conversation repair against trying every edit; all messages are made up for the tests."""

import hashlib
import itertools
import random
import re

from airledger.llm import conversations

BLANK = re.compile(r"[^\x20\x09-\x0D]")


def nulls_first(value):
    return (value is not None, value if value is not None else 0)


def cheapest(rows):
    """Cost, edits and messages of the best repair, found by trying all; rows are (role, text, fault)."""
    found = []
    for edits in itertools.product(["K", "R", "D", "IK", "IR", "ID", "IIK", "IIR", "IID"], repeat=len(rows)):
        for end in ("", "I", "II"):
            cost, after = 0, []
            expected = lambda: "assistant" if after and (after[-1][0] or "").startswith("u") else "user"
            for (role, text, fault), edit in zip(rows, edits):
                for _ in edit[:-1]:
                    after.append((expected(), ""))
                if edit[-1] != "D":
                    cost += 100 if fault in ("blank", "duplicate") else fault == "truncated"
                    after.append((role if edit[-1] == "K" else expected(), text))
                cost += 2 * (len(edit) - 1) + {"K": 0, "R": 2, "D": 3}[edit[-1]]
            for _ in end:
                after.append((expected(), ""))
            if re.fullmatch("(s?(ua)+)?", "".join((role or "-")[:1] for role, _ in after)):
                found.append((cost + 2 * len(end), "".join(edits) + end, after))
    return min(found, key=lambda x: x[:2])


def audited(rows):
    """What the operator has to return for one conversation of (turn, role, text)."""
    digest = lambda text: hashlib.sha256((text or "").encode()).digest()
    rows = sorted(rows, key=lambda r: (nulls_first(r[0]), r[1] is not None, r[1] or "", digest(r[2])))
    judged, seen = [], set()
    for _, role, text in rows:
        held = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not held else "duplicate" if (role, text) in seen else "" if held[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    initials = [(role or "-")[:1] for _, role, _ in rows]
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits, after = cheapest(judged)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: sum(x[2] == f for x in judged) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        "cost": cost,
        "audit": edits,
    }, after


def made_up(n, most=4, seed=3):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "ok"]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    return [
        (conv, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts))
        for conv in range(n)
        for _ in range(rng.randint(1, most))
    ]


def test_audits_and_repairs_match_trying_everything(spark):
    rows = made_up(60)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = conversations.audit_conversations(messages)
    got = {r["conv_id"]: r.asDict() for r in audits.collect()}
    after = {}
    repaired = conversations.repair_conversations(messages, audits)
    for r in repaired.orderBy("conv_id", "place").collect():
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.digest_conversations(repaired).collect()}
    for conv in {r[0] for r in rows}:
        want, messages_after = audited([r[1:] for r in rows if r[0] == conv])
        assert got[conv] == {"conv_id": conv} | want
        assert after.get(conv, []) == messages_after
        if messages_after:
            joined = "\n".join(f"{role}:{text}" for role, text in messages_after)
            assert digests[conv] == hashlib.sha256(joined.encode()).hexdigest()


def test_long_conversations_are_joined_from_stretches(spark):
    rows = [(i % 2, i, role, text) for i, (_, _, role, text) in enumerate(made_up(300, seed=4))] + [(None, 1, "user", "Hi.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(conversations.audit_conversations(messages).collect(), key=str)
    parts = sorted(conversations.audit_conversations(messages.repartition(5), stretch=3).collect(), key=str)
    assert whole == parts and len(whole) == 3


def test_no_conversations(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversations.audit_conversations(messages)
    assert audits.collect() == []
    assert conversations.digest_conversations(conversations.repair_conversations(messages, audits)).collect() == []
