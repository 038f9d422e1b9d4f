"""A set of hashed keys as a bit table of bounded size, small enough for every task whatever the corpus holds.

It may take a strange key for one of the set, never the reverse. Use it to spare work, not to decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table (8 MB), and of the largest (64 MB).
TABLE_BITS = 1 << 26
MOST_BITS = 1 << 29

#: Keys on their way to :func:`repeated_key_bits`: those of one part of the table as a string of 4-byte numbers.
PACKED_KEYS = "part long, keys binary"
#: Bits of a key that are compared there. The first 8 tell the part.
_PACKED_BITS = 40


def table_bits(text_bytes: int) -> int:
    """Bits for the strings of so much text: one for every 16 bytes, within the bounds above."""
    return min(MOST_BITS, max(TABLE_BITS, 1 << (text_bytes // 16).bit_length()))


def key_bits(keys: DataFrame, size: int = TABLE_BITS) -> DataFrame:
    """The table of the column ``key`` as at most ``size / 64`` numbers ``bits``, each with its place ``at``."""
    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    return keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits"))


def key_table(bits: DataFrame, size: int = TABLE_BITS) -> np.ndarray:
    """The numbers that :func:`key_bits` found, brought to the driver for the tasks."""
    rows = bits.toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(64 * len(table) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def packed_keys(keys: np.ndarray, owner: np.ndarray, size: int) -> dict:
    """The ``keys`` by parts of a table of ``size`` bits, each as often as it has owners, but twice at most.

    ``owner`` has a small number for each key's owner.
    """
    more = _PACKED_BITS - (size.bit_length() - 1)
    place, rest = keys & np.uint64(size - 1), (keys // np.uint64(size)) & np.uint64((1 << more) - 1)
    found = ((place << np.uint64(more) | rest) << np.uint64(24)) | owner.astype(np.uint64)
    found.sort()
    found = found[np.append(True, found[1:] != found[:-1])[: len(found)]] >> np.uint64(24)
    found = found[np.append([True, True], found[2:] != found[:-2])[: len(found)]]
    parts, starts = np.unique(found >> np.uint64(32), return_index=True)
    keys = [x.tobytes() for x in np.split(found.astype(np.uint32), starts[1:])] if len(parts) else []
    return {"part": pa.array(parts.astype(np.int64)), "keys": pa.array(keys, pa.binary())}


def repeated_key_bits(packed: DataFrame, size: int) -> DataFrame:
    """The table, as of :func:`key_bits`, of the keys that :func:`packed_keys` gave twice or more."""
    more = _PACKED_BITS - (size.bit_length() - 1)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys")):
                held.setdefault(part, []).append(np.frombuffer(keys.as_py(), np.uint32))
        while held:
            part, found = held.popitem()
            keys = np.sort(np.concatenate(found))
            twice = keys[1:][keys[1:] == keys[:-1]].astype(np.uint64)
            place = np.unique((np.uint64(part << 32) | twice) >> np.uint64(more))
            at, starts = np.unique(place >> np.uint64(6), return_index=True)
            if len(at):
                bits = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), starts)
                yield pa.RecordBatch.from_pydict({"at": at.astype(np.int64), "bits": bits.view(np.int64)})

    return packed.repartition("part").mapInArrow(over, "at long, bits long")
