"""Scoring texts with prediction by partial matching (PPM) over their bytes.

A trie holds, for every context of up to a few bytes, how often each byte followed. A byte is coded in
the longest context seen; if it never followed there, an escape is paid and the next shorter context
is asked, where the bytes already ruled out no longer count (symbol exclusion). An escape is as
likely as half the share that first sightings have of the context (method D). The code lengths of a text's
bytes and its end add up to the text's log10 probability.

The trie is trained beforehand, so the bytes that an escape rules out depend on the context alone and
every step is a table lookup, done for all bytes of many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airledger.llm.common import ASCII_LOWER, utf8
from airledger.llm.lookup import Lookup
from airledger.llm.shingles import IS_SPACE

#: Bytes of context. A gram is a context and the byte after it, as a number with its length on top.
ORDER = 5
END = 0xFF  # never part of UTF-8; also stands before a text's first byte
_LOWER = np.frombuffer(ASCII_LOWER, np.uint8)
_LENGTH = 56  # a number's bits from here on tell how many bytes a gram holds


def _single_spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' lower-case words with one space between them, end to end, and where each text starts."""
    data, at = utf8(texts)
    space = np.append(IS_SPACE[data], True)
    kept = ~space[:-1] | ~space[1:]
    last = at[1:][np.diff(at) > 0] - 1
    kept[last] = ~space[last]
    places = np.flatnonzero(kept)
    if len(places):
        first = np.minimum(np.searchsorted(places, at[:-1]), len(places) - 1)
        leading = places[first]
        kept[leading[space[leading] & (leading >= at[:-1]) & (leading < at[1:])]] = False
    before = np.append(0, np.cumsum(kept))
    return np.where(space[:-1], 32, _LOWER[data])[kept].astype(np.uint8), before[at]


def stream(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the highest order at every byte and end of the texts, and where each text's begin.

    White space counts as one space between words, as in a list of words.
    """
    data, at = _single_spaced(texts)
    n = len(at) - 1
    padded = np.full(len(data) + n * (order + 1), END, np.uint8)
    moved = np.repeat(np.arange(n) * (order + 1) + order, np.diff(at))
    padded[np.arange(len(data)) + moved] = data
    grams = np.zeros(len(padded) - order if n else 0, np.uint64)
    for k in range(order + 1):
        grams = (grams << np.uint64(8)) | padded[k : k + len(grams)]
    coded = np.ones(len(grams), bool)  # windows that would start in one text and end in the next
    begins = at[1:-1] + np.arange(1, n) * (order + 1)
    for k in range(1, order + 1):
        coded[begins - k] = False
    return grams[coded], at + np.arange(n + 1)


def suffixes(grams: np.ndarray, order: int) -> np.ndarray:
    """The grams with a context of the last ``order`` bytes only."""
    return (grams & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64((order + 1) << _LENGTH)


def contexts_of(grams: np.ndarray) -> np.ndarray:
    """Each gram without its last byte."""
    length = grams >> np.uint64(_LENGTH)
    return ((grams & np.uint64((1 << _LENGTH) - 1)) >> np.uint64(8)) | (length << np.uint64(_LENGTH))


def shortened(keys: np.ndarray, bytes_held: int) -> np.ndarray:
    """Grams or contexts, all with so many bytes, without their first byte."""
    low = np.uint64((1 << 8 * (bytes_held - 1)) - 1)
    return (keys & low) | ((keys >> np.uint64(_LENGTH)) - np.uint64(1) << np.uint64(_LENGTH))


class Trie:
    """Counts of grams of every order, laid out for scoring. The suffix of a gram in it is in it too."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.order = order
        self.grams = Lookup(grams)
        keys, group = np.unique(contexts_of(grams), return_inverse=True)
        self.contexts = Lookup(keys)
        counts = counts.astype(np.float64)
        total = np.bincount(group, counts)
        kinds = np.bincount(group).astype(np.float64)
        self.direct = np.log10((2 * counts - 1) / (2 * total)[group]).astype(np.float32)
        self.escape = np.log10(kinds / (2 * total)).astype(np.float32)
        self.log_counts = np.log10(2 * counts - 1).astype(np.float32)
        # What the next shorter context still offers once the bytes seen in this one are ruled out.
        left, new = np.ones(len(keys)), np.zeros(len(keys))
        for k in range(1, order + 1):
            own = np.flatnonzero(grams >> np.uint64(_LENGTH) == k + 1)
            ruled_out = np.bincount(group[own], counts[self.grams.find(shortened(grams[own], k + 1))], len(keys))
            at = np.flatnonzero(keys >> np.uint64(_LENGTH) == k + 1)
            parent = self.contexts.find(shortened(keys[at], k))
            new[at] = kinds[parent] - kinds[at]
            left[at] = np.maximum(1.0, 2 * (total[parent] - ruled_out[at]))
        self.left = np.log10(left).astype(np.float32)
        self.left_escape = np.where(new > 0, np.log10(np.maximum(new, 1.0)) - self.left, 0.0).astype(np.float32)
        empty = self.contexts.find(np.array([1 << _LENGTH], np.uint64))
        self.unseen = -np.log10(max(1.0, 256.0 - (kinds[empty[0]] if len(kinds) else 0)))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after its context."""
        if not len(self.escape):  # nothing was learnt
            return np.full(len(grams), self.unseen)
        found = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        longer = np.full(len(grams), -1, np.int32)  # the context last escaped from
        for k in range(self.order, -1, -1):
            keys = suffixes(grams[open_], k)
            place = self.grams.find(keys)
            hit = place >= 0
            at, came = place[hit], longer[hit]
            found[open_[hit]] += np.where(came < 0, self.direct[at], self.log_counts[at] - self.left[came])
            open_, longer = open_[~hit], longer[~hit]
            context = self.contexts.find(contexts_of(keys[~hit]))
            cost = np.where(longer < 0, self.escape[context], self.left_escape[longer])
            found[open_] += np.where(context < 0, 0.0, cost)
            longer = np.where(context < 0, longer, context)
        found[open_] += self.unseen
        return found
