"""Word shingles of whole texts as sets of 64-bit numbers, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airledger.llm.common import ASCII_LOWER, utf8

_RANDOM = np.random.default_rng(20240101)
#: A random number per byte; upper-case A-Z share those of their lower case.
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[np.frombuffer(ASCII_LOWER, np.uint8)]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number per word of the texts, end to end, and each text's first word (one bound more at the end).

    Words are runs of anything but ASCII white space, with A-Z taken as a-z. Equal words get equal
    numbers in any text.
    """
    data, at = utf8(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    turns = np.diff(inside)
    cuts = at[1:-1]  # a text's end also ends its last word
    joined = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(joined[(inside[joined] == 1) & (inside[joined + 1] == 1)])
    starts = np.union1d(np.flatnonzero(turns == 1), joined)
    ends = np.union1d(np.flatnonzero(turns == -1), joined)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_UNBASE, len(data))[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of ``width``-word shingles, sorted.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    windows = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        windows = (windows + hashes[k : k + len(windows)]) * np.uint64(_BASE) + np.uint64(1)
    windows = mixed(windows)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= width:
            yield np.unique(windows[first : last - width + 1])
        elif last > first:
            whole = np.uint64(0)
            with np.errstate(over="ignore"):
                for h in hashes[first:last]:
                    whole = (whole + h) * np.uint64(_BASE) + np.uint64(1)
            yield mixed(np.array([whole + np.uint64(last - first)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
