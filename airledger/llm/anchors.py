"""Anchors: a sparse choice of text positions that equal passages share.

Every window of a given length has one anchor inside it, chosen by the window's content alone: the
leftmost of its short strings with the smallest hash. Equal windows, wherever they stand, thus have
their anchors at the same place, and comparing anchors is enough to find them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airledger.llm.shingles import mixed, powers

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240202).integers(1, 2**63, 256, dtype=np.uint64)


class Runs(NamedTuple):
    """Anchors in order: the text of each, its position, its windows' first and last start, its string."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` (16 to 24) bytes from each position on."""
    n = max(0, len(data) - length + 1)
    eight = np.ndarray(len(data) - 7 if n else 0, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    found = eight[:n] * np.uint64(_BASE)
    for k in (8, length - 8):
        found = (found ^ (found >> np.uint64(32))) + eight[k : k + n]
        found *= np.uint64(0xC2B2AE3D27D4EB4F)
    return found ^ (found >> np.uint64(29))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    held = 1
    while 2 * held <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    rest = width - held
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, at: np.ndarray, window: int, length: int) -> Runs:
    """The anchors of all windows inside the texts that lie between the bounds ``at`` of ``data``."""
    if len(data) < window:
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, np.uint64))
    hashes = string_hashes(data, length)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    smallest = smallest_ahead(ranked, window - length + 1)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(at) >= window)
    np.add.at(inside, at[long], 1)
    np.add.at(inside, at[long + 1] - window + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[: len(smallest)].view(bool)
    turns = np.ones(len(smallest) + 1, bool)
    turns[1:-1] = (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(turns[:-1] & inside), np.flatnonzero(turns[1:] & inside)
    anchor = (smallest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Runs(np.searchsorted(at, first, "right") - 1, anchor, first, last, hashes[anchor])


class SpanHashes:
    """Hashes of any spans of the same bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))
