"""A read-only map from numbers to places that answers for a whole array at once."""

from __future__ import annotations

import numpy as np

from airledger.llm.shingles import mixed


class Lookup:
    """Open addressing over at least twice as many slots as keys; keys are distinct and not 0."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64, copy=False)
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.last = (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.places = np.full(1 << bits, -1, np.int32)
        open_, slots = np.arange(len(keys)), self._slots(keys)
        while len(open_):
            free = self.keys[slots] == 0
            self.places[slots[free]] = open_[free]  # of several for one slot, the last stays
            won = np.zeros(len(open_), bool)
            won[free] = self.places[slots[free]] == open_[free]
            self.keys[slots[won]] = keys[open_[won]]
            open_, slots = open_[~won], (slots[~won] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the array the map was built from, or -1."""
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.places[slots], np.int32(-1))
        open_ = np.flatnonzero((held != keys) & (held != 0))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & self.last
            held = self.keys[slots]
            hit = held == keys[open_]
            found[open_[hit]] = self.places[slots[hit]]
            more = ~hit & (held != 0)
            open_, slots = open_[more], slots[more]
        return found
