"""Finding what is wrong with conversations and the cheapest edits that mend them.

A mended conversation is an optional system message and then user and assistant messages in turn. The
edits of a conversation come from a dynamic programme over its messages that keeps, for each role the
conversation may go on with, the cheapest way to get there. Ways share their beginnings: each is a
linked node with its last edits, the node before it and ancestors at distances that double. Of ways of
equal cost the first in ASCII order counts; where two part is found by a search for their longest
common prefix over the ancestors' rolling hashes.

Messages are sorted over the whole cluster, so a very long conversation is spread over many tasks. Each
task works out its stretch for every role it may begin with, and the stretches are then joined by the
same programme, in which a stretch stands for a message.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import written

#: Messages that a task handles as one stretch; bounds its memory.
STRETCH = 4096
BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Costs of the edits; an ending that was cut off and stays costs as much as CUT_OFF.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1

#: Where a conversation stands: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or changed message takes in each place, as the place that it leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
#: What completes a conversation that stands there.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: From each place to each other: cost and edits, or None if no edits lead there.
Steps = tuple[tuple[tuple[int, str] | None, ...], ...]


@dataclass(frozen=True, slots=True, eq=False)
class Way:
    """The edits up to a message, as a node that other ways may build on."""

    cost: int = 0
    edits: str = ""
    ancestors: tuple[Way, ...] = ()
    hash: int = 0


ORIGIN = Way()


def _follow(way: Way, cost: int, edits: str) -> Way:
    ancestors = [way] if way is not ORIGIN else []
    while ancestors and len(ancestors[-1].ancestors) >= len(ancestors):
        ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])
    return Way(way.cost + cost, edits, tuple(ancestors), (way.hash * 1_000_003 + hash(edits)) % (2**61 - 1))


def _same(x: Way, y: Way) -> bool:
    """Whether two ways of equal length hold the same edits.

    The edits so far decide where a conversation stands, and each place keeps a single way. So ways of
    equal edits are one node, which tells a collision of hashes from a match.
    """
    return x.hash == y.hash and x is y


def _earlier(x: Way, y: Way) -> bool:
    """Whether the edits of ``x`` come first in ASCII order; both cover the same messages."""
    while apart := [(a, b) for a, b in zip(x.ancestors, y.ancestors) if not _same(a, b)]:
        x, y = apart[-1]
    return x.edits < y.edits


def join_steps(ways: list[Way | None], steps: Steps) -> list[Way | None]:
    """The best way to each place after one more message or stretch."""
    best: list[Way | None] = [None] * 4
    for way, row in zip(ways, steps):
        for place, step in enumerate(row):
            if way is None or step is None or (best[place] and best[place].cost < way.cost + step[0]):
                continue
            found = _follow(way, *step)
            if best[place] is None or found.cost < best[place].cost or _earlier(found, best[place]):
                best[place] = found
    return best


def spelled(way: Way) -> str:
    parts = []
    while way is not ORIGIN:
        parts.append(way.edits)
        way = way.ancestors[0] if way.ancestors else ORIGIN
    return "".join(reversed(parts))


@lru_cache(maxsize=None)
def message_steps(kind: str) -> Steps:
    """What can be done with one message, insertions before it included.

    ``kind`` is the initial of its role (``-`` for any other than s, u and a) and then ``!`` if it has to
    go, ``~`` if its end was cut off, or a space.
    """
    initial, fault = kind
    table = []
    for start in range(4):
        row: dict[int, tuple[int, str]] = {}

        def offer(place: int, inserted: int, edit: str) -> None:
            cost = inserted * COST[INSERT] + COST[edit] + (CUT_OFF if fault == "~" and edit != DELETE else 0)
            row[place] = min(row.get(place, (cost, "~")), (cost, INSERT * inserted + edit))

        place = start
        for inserted in range(3):
            offer(place, inserted, DELETE)
            if fault != "!":
                offer(NEXT[place], inserted, REROLE)
                if initial == INITIAL[NEXT[place]]:
                    offer(NEXT[place], inserted, KEEP)
                elif initial == "s" and place == START:
                    offer(SYSTEM, inserted, KEEP)
            place = NEXT[place]
        table.append(tuple(row.get(place) for place in range(4)))
    return tuple(table)


@lru_cache(maxsize=1024)
def stretch_steps(kinds: str) -> Steps:
    """The same for consecutive messages, given as their kinds one after the other."""
    table = []
    for start in range(4):
        ways: list[Way | None] = [ORIGIN if place == start else None for place in range(4)]
        for i in range(0, len(kinds), 2):
            ways = join_steps(ways, message_steps(kinds[i : i + 2]))
        table.append(tuple(way and (way.cost, spelled(way)) for way in ways))
    return tuple(table)


def cheapest_edits(stretches: Iterator[Steps]) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    ways: list[Way | None] = [ORIGIN, None, None, None]
    for steps in stretches:
        ways = join_steps(ways, steps)
    ends = [(w.cost + len(ENDING[p]) * COST[INSERT], spelled(w) + ENDING[p]) for p, w in enumerate(ways) if w]
    return min(ends)


# -- faults ------------------------------------------------------------------------------------


def _order(messages: DataFrame) -> list[Column]:
    return [F.col(c) for c in ("conv_id", "turn", "role", "digest")]


def _digested(messages: DataFrame) -> DataFrame:
    return messages.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))


def message_faults(messages: DataFrame) -> DataFrame:
    """Equal messages of a turn as one row: ``times``, and the ``fault`` of the first of them.

    A message is blank, else a duplicate of an earlier one, else truncated (it ends in none of ``.!?``).
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    end = F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    rows = _digested(messages).groupBy("conv_id", "turn", "role", "digest", end.alias("end")).agg(
        F.count(F.lit(1)).alias("times")
    )
    first = F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    again = rows.groupBy("conv_id", "role", "digest").agg(first.alias("first"), F.count(F.lit(1)).alias("turns"))
    again = again.where("turns > 1").select(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest", "first")))
    joined = rows.join(again, F.expr("conv_id <=> _conv_id AND role <=> _role AND digest = _digest"), "left")
    repeated = F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))
    fault = F.when((F.col("end") != "blank") & repeated, "duplicate").otherwise(F.col("end"))
    return joined.select("conv_id", "turn", "role", "digest", "times", fault.alias("fault"))


STRETCHES = """conv_id long, task int, place int, blank long, duplicate long, truncated long, illegal long,
    turns long, first_turn long, last_turn long, first_role string, last_role string,
    steps array<array<struct<cost: int, edits: string>>>"""
_STEPS = pa.list_(pa.list_(pa.struct([("cost", pa.int32()), ("edits", pa.string())])))


class _Stretch:
    """Consecutive messages of a conversation, summed up."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.kinds: list[str] = []
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None

    def add(self, turn: int | None, role: str | None, fault: str) -> None:
        initial = (role or "-")[0]
        initial = initial if initial in "sua" else "-"
        if self.kinds:
            self.illegal += self.kinds[-1][0] + initial not in ("su", "ua", "au")
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.faults[fault] += 1
        self.kinds.append(initial + {"": " ", "truncated": "~"}.get(fault, "!"))

    def row(self, task: int, place: int) -> dict:
        steps = [[s and {"cost": s[0], "edits": s[1]} for s in row] for row in stretch_steps("".join(self.kinds))]
        return self.faults | {
            "conv_id": self.conv_id, "task": task, "place": place, "illegal": self.illegal, "turns": self.turns,
            "first_turn": self.first_turn, "last_turn": self.last_turn,
            "first_role": self.kinds[0][0], "last_role": self.kinds[-1][0], "steps": steps,
        }


_STRETCH_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("task", pa.int32()), ("place", pa.int32())]
    + [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn")]
    + [("first_role", pa.string()), ("last_role", pa.string()), ("steps", _STEPS)]
)


def _stretches(faults: DataFrame, most: int) -> DataFrame:
    """Sorts the messages of all conversations and sums up each task's share of a conversation."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        current: _Stretch | None = None
        for batch in batches:
            done = []
            for conv_id, turn, role, times, fault in zip(*(batch.column(i).to_pylist() for i in range(5))):
                for copy in range(times):
                    if current and (current.conv_id != conv_id or len(current.kinds) >= most):
                        done.append(current.row(task, place))
                        current, place = None, place + 1
                    current = current or _Stretch(conv_id)
                    current.add(turn, role, fault if copy == 0 or fault == "blank" else "duplicate")
            yield pa.RecordBatch.from_pylist(done, _STRETCH_SCHEMA)
        if current:
            yield pa.RecordBatch.from_pylist([current.row(task, place)], _STRETCH_SCHEMA)

    ordered = faults.repartitionByRange(*_order(faults)).sortWithinPartitions(*_order(faults))
    return ordered.select("conv_id", "turn", "role", "times", "fault").mapInArrow(over, STRETCHES)


AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_AUDIT_SCHEMA = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)


def _audit(parts: list[dict]) -> dict:
    """One conversation from its stretches in order."""
    row = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
    row["illegal"] += sum(x["last_role"] + y["first_role"] not in ("su", "ua", "au") for x, y in itertools.pairwise(parts))
    timed = [p for p in parts if p["turns"]]
    turns = sum(p["turns"] for p in timed) - sum(x["last_turn"] == y["first_turn"] for x, y in itertools.pairwise(timed))
    gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - turns if timed else 0
    steps = (tuple(tuple(s and (s["cost"], s["edits"]) for s in line) for line in p["steps"]) for p in parts)
    cost, audit = cheapest_edits(steps)
    return row | {"conv_id": parts[0]["conv_id"], "gaps": gaps, "cost": cost, "audit": audit}


def audit_conversations(messages: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; they are taken by turn (nulls first), those
    of one turn by role and then by a digest of their text. Returns one row per conversation:

    * ``gaps``: turn numbers missing between the first and the last; ``illegal``: neighbours whose roles
      do not follow each other; ``blank``, ``duplicate`` and ``truncated``: messages with that fault,
      each counted for its first;
    * ``cost`` and ``audit``: the edits in order, K for keep, R for a change of role, D for delete and I for
      an inserted empty message. Blank messages and duplicates have to go.

    A null text is blank, a null role fits nowhere, and rows without an id form one conversation. The
    result is the same for any number of messages in a ``stretch``.
    """
    stretches = written(_stretches(message_faults(messages), stretch), "conversation-stretches")

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[dict] = []
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if parts and parts[0]["conv_id"] != part["conv_id"]:
                    done.append(_audit(parts))
                    parts = []
                parts.append(part)
            yield pa.RecordBatch.from_pylist(done, _AUDIT_SCHEMA)
        if parts:
            yield pa.RecordBatch.from_pylist([_audit(parts)], _AUDIT_SCHEMA)

    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "task", "place").mapInArrow(over, AUDITS)


# -- repair ------------------------------------------------------------------------------------

REPAIRED = "conv_id long, place long, edit string, role string, text string"
_REPAIRED_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)


class _Editor:
    """Applies a conversation's edits to its messages as they come by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.place, self.stands = audit, 0, 0, START

    def _put(self, conv_id: int | None, edit: str, role: str, text: str) -> dict:
        self.place += 1
        return {"conv_id": conv_id, "place": self.place, "edit": edit, "role": role, "text": text}

    def inserted(self, conv_id: int | None) -> Iterator[dict]:
        while self.audit[self.at : self.at + 1] == INSERT:
            self.at, self.stands = self.at + 1, NEXT[self.stands]
            yield self._put(conv_id, INSERT, ROLE[self.stands], "")

    def edited(self, conv_id: int | None, role: str | None, text: str | None) -> Iterator[dict]:
        yield from self.inserted(conv_id)
        edit = self.audit[self.at]
        self.at += 1
        if edit == KEEP:
            self.stands = SYSTEM if self.stands == START and role.startswith("s") else NEXT[self.stands]
            yield self._put(conv_id, edit, role, text)
        elif edit == REROLE:
            self.stands = NEXT[self.stands]
            yield self._put(conv_id, edit, ROLE[self.stands], text)


def repair_conversations(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages that are left once the edits of ``audits`` are made.

    Returns ``conv_id``, ``place`` (from 1), ``edit``, ``role`` and ``text``. A conversation is in one task, in
    order; it passes through and is never held whole.
    """
    rows = _digested(messages.select("conv_id", "turn", "role", "text")).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", "audit")
    order = [F.col("conv_id"), F.col("audit").isNull(), *_order(rows)[1:]]
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, conv = _Editor(""), None
        for batch in batches:
            done: list[dict] = []
            for conv_id, role, text, audit in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if audit is not None:
                    done.extend(editor.inserted(conv))
                    editor, conv = _Editor(audit), conv_id
                else:
                    done.extend(editor.edited(conv_id, role, text))
            yield pa.RecordBatch.from_pylist(done, _REPAIRED_SCHEMA)
        yield pa.RecordBatch.from_pylist(list(editor.inserted(conv)), _REPAIRED_SCHEMA)

    return both.select("conv_id", "role", "text", "audit").mapInArrow(over, REPAIRED)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: a digest of ``role:text`` of all messages, joined by line feeds.

    Takes the result of :func:`repair_conversations` as it is, whose tasks hold conversations in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 1:
                    if digest:
                        done.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
                    conv, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": digest.hexdigest()}], schema)

    return repaired.mapInArrow(over, "conv_id long, repaired_sha256 string")
