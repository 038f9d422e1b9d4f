"""Removing text that an earlier document already holds, down to 50 bytes.

Strings are ranked at growing lengths, as prefix doubling does, and drop out as soon as they are
unique. To start at every byte would multiply the corpus, so ranking starts at anchors, which equal
passages share (see :mod:`airledger.llm.anchors`):

1. the short string at each anchor; one that a single document holds cannot lie in a repeat. The shared ones go
   back to the texts as a bit table, so neither texts nor anchors move for the next step;
2. of the others, the span of all windows that the anchor stands for; most repeats go on beyond it, so
   one comparison settles all its windows;
3. where equal anchors have different spans, at the edges of repeats, the anchor's string grown by 15
   bytes to either side; each window holds one of the two;
4. of windows that hold a shared one, each by itself; a bit table first rules out most that stand alone.

Tables of a step are removed as soon as the next one's are written, so disk holds one step at a time.

Every ranking is a grouping that keeps the smallest document id, combined in the map tasks first, so
a passage in very many documents is no single task's work.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.anchors import SpanHashes, anchored_runs, string_hashes
from airledger.llm.common import id_and_text, slices, utf8, written, written_meanwhile
from airledger.llm.key_table import PACKED_KEYS, key_table, may_hold, packed_keys, repeated_key_bits, table_bits

#: Shortest repeat that is removed, and the length of the strings that anchors are chosen by, in bytes.
WINDOW = 50
SEED = 20
#: Bytes of text that are hashed at a time. Each takes about a hundred bytes of a task's memory meanwhile.
SLICE_BYTES = 1 << 20
#: What tells rows apart: rows may share an id and differ in text.
_ROW = ["doc_id", "text_key"]
#: Every window around an anchor holds the anchor's string with so many more bytes before it or after it.
_GROWN = (WINDOW - SEED) // 2


def _free_shuffles(docs: DataFrame) -> None:
    """Lets Spark delete the shuffle files of steps whose results are written.

    It does so once the driver has collected all that refers to them, which takes two passes.
    """
    for _ in range(2):
        gc.collect()
        docs.sparkSession.sparkContext._jvm.System.gc()


def _over_texts(rows: DataFrame, found: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Applies ``found`` to the bytes and bounds of many texts at once."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_pydict(found(part, *utf8(part.column("text"))))

    return rows.mapInArrow(over, schema)


def _row_of(part: pa.RecordBatch, text: np.ndarray) -> dict:
    return {c: part.column(c).take(pa.array(text)) for c in _ROW}


def _anchors(part: pa.RecordBatch, data: np.ndarray, at: np.ndarray, bits: int) -> dict:
    runs = anchored_runs(data, at, WINDOW, SEED)
    return packed_keys(runs.key, runs.text, bits)


def _spans(part: pa.RecordBatch, data: np.ndarray, at: np.ndarray, shared: np.ndarray) -> dict:
    """The span of each anchor whose string is in the table ``shared``."""
    runs = anchored_runs(data, at, WINDOW, SEED)
    wanted = may_hold(shared, runs.key)
    text, anchor, first, last, key = (x[wanted] for x in runs)
    hashes = SpanHashes(data)
    # A few bits do for the grown strings: they only rule out, and only among equal anchors.
    before = hashes.of(np.maximum(anchor - _GROWN, at[text]), anchor + SEED)
    after = hashes.of(anchor, np.minimum(anchor + SEED + _GROWN, at[text + 1]))
    return _row_of(part, text) | {
        "place": (anchor - at[text]).astype(np.int32),
        "start": (first - at[text]).astype(np.int32),
        "stop": (last + WINDOW - at[text]).astype(np.int32),
        "key": key.view(np.int64),
        "span": hashes.of(first, last + WINDOW).view(np.int64),
        "before": (before >> np.uint64(40)).astype(np.int32),
        "after": (after >> np.uint64(40)).astype(np.int32),
    }


def _places(part: pa.RecordBatch, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the start of every window that starts in one of the row's ``places``, which are ranges here."""
    places = part.column("places")
    text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    first, last = (x.to_numpy().astype(np.int64) for x in places.flatten().flatten())
    sizes = last - first + 1
    starts = np.arange(int(sizes.sum())) + np.repeat(first + at[text] - (np.cumsum(sizes) - sizes), sizes)
    return np.repeat(text, sizes), starts


def _window_keys(part: pa.RecordBatch, data: np.ndarray, at: np.ndarray, bits: int) -> dict:
    text, starts = _places(part, at)
    return packed_keys(SpanHashes(data).of(starts, starts + WINDOW), text, bits)


def _windows(part: pa.RecordBatch, data: np.ndarray, at: np.ndarray, shared: np.ndarray) -> dict:
    """The windows in the row's ``places`` whose string is in the table ``shared``."""
    text, starts = _places(part, at)
    span = SpanHashes(data).of(starts, starts + WINDOW)
    wanted = may_hold(shared, span)
    text, starts, span = text[wanted], starts[wanted], span[wanted]
    return _row_of(part, text) | {
        "start": (starts - at[text]).astype(np.int32),
        "key": string_hashes(data, SEED)[starts].view(np.int64),
        "span": span.view(np.int64),
    }


def _held_earlier(strings: DataFrame) -> DataFrame:
    """Adds ``earlier``: whether a document with a smaller id holds the same string.

    ``key`` and ``span`` are independent hashes of its start or anchor and of the whole.
    """
    first = strings.groupBy("key", "span").agg(F.min("doc_id").alias("first_id"))
    return strings.join(first, ["key", "span"]).withColumn("earlier", F.col("first_id") < F.col("doc_id"))


def _shared(strings: DataFrame, *columns: str) -> DataFrame:
    """The values of ``columns`` that two documents or more have."""
    found = strings.groupBy(*columns).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return found.where("least < most").select(*columns)


def _with_text(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Texts with all their ``places``; texts without any are left out."""
    return rows.join(places.groupBy(*_ROW).agg(F.collect_set("place").alias("places")), _ROW)


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``text_key``, ``start``, ``stop``, in bytes) of 50 bytes or more that an earlier document holds.

    They may overlap, and together they cover every such string of ``rows`` (``doc_id``, ``text_key``, ``text``).
    """
    # A copy of a whole text loses all of it; what it shares with others, the first of the copies does too.
    sizes = rows.select(*_ROW, F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("stop"))
    first = sizes.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = written(sizes.join(first, "digest").where("first_id < doc_id").drop("digest", "first_id"), "whole-copies")
    firsts = rows.join(copies, _ROW, "left_anti")

    bits = table_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    anchors = _over_texts(firsts, lambda *text: _anchors(*text, bits), PACKED_KEYS)
    shared = key_table(written(repeated_key_bits(anchors, bits), "shared-strings"), bits)
    _free_shuffles(rows)

    schema = "doc_id long, text_key long, place int, start int, stop int, key long, span long, before int, after int"
    with written_meanwhile(_over_texts(firsts, lambda *text: _spans(*text, shared), schema), "anchor-spans") as spans:
        _free_shuffles(rows)
        differ = spans.groupBy("key").agg(F.min("span").alias("least"), F.max("span").alias("most")).where("least < most")
        differ = written(differ.select("key"), "differing-strings")
        _free_shuffles(rows)
        settled = _held_earlier(spans).drop("span", "first_id")
        for c in ("place", "key", "before", "after"):
            settled = settled.withColumn(c, F.when(~F.col("earlier"), F.col(c)))  # of no more use once settled
        settled = written(settled, "settled-spans")
    _free_shuffles(rows)

    edges = settled.where("NOT earlier").join(differ, "key", "left_semi")
    for side in ("before", "after"):
        shared = _shared(edges, "key", side).withColumn(f"{side}_shared", F.lit(True))
        edges = edges.join(shared, ["key", side], "left")
    middle = F.col("place") - _GROWN
    first = F.when(F.col("before_shared"), F.col("start")).otherwise(F.greatest("start", middle))
    last = F.when(F.col("after_shared"), F.col("stop") - WINDOW).otherwise(F.least(F.col("stop") - WINDOW, middle))
    ranges = edges.where("before_shared OR after_shared").select(
        *_ROW, F.struct(first.alias("first"), last.alias("last")).alias("place")
    )
    ranges = written(ranges.where("place.first <= place.last"), "edge-ranges")
    _free_shuffles(rows)
    edge_texts = _with_text(rows, ranges)
    windows = _over_texts(edge_texts, lambda *text: _window_keys(*text, bits), PACKED_KEYS)
    repeated = key_table(written(repeated_key_bits(windows, bits), "shared-windows"), bits)
    _free_shuffles(rows)
    schema = "doc_id long, text_key long, start int, key long, span long"
    with written_meanwhile(_over_texts(edge_texts, lambda *text: _windows(*text, repeated), schema), "edge-windows") as windows:
        _free_shuffles(rows)
        repeats = _held_earlier(windows).where("earlier")
        repeats = written(repeats.select(*_ROW, "start", (F.col("start") + WINDOW).alias("stop")), "repeated-windows")
    _free_shuffles(rows)
    whole = copies.where(F.col("stop") >= WINDOW).select(*_ROW, F.lit(0).alias("start"), "stop")
    return settled.where("earlier").select(*_ROW, "start", "stop").unionByName(repeats).unionByName(whole)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    found: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    return found


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a 50-byte string of a document with a smaller id.

    Returns per row ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed runs as ``start`` and
    ``stop``) and ``remaining`` (binary, as a cut may fall inside a character). Repeats are judged on
    the texts as given. A null text is empty. A row without an id neither loses text nor makes others
    lose it; rows that repeat an id do not count as earlier than each other.
    """
    rows = id_and_text(docs, id_column, text_column).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(rows).groupBy(*_ROW).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            sizes, removed, remaining = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py().encode()
                found = _merged(spans.as_py() or [])
                keep = [0, *(x for run in found for x in run), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in found])
                remaining.append(b"".join(data[a:b] for a, b in zip(keep[::2], keep[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, runs), pa.array(remaining, pa.binary())],
                ["doc_id", "n_bytes", "removed", "remaining"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, remaining binary"
    return rows.join(spans, _ROW, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
