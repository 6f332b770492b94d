"""Minimal perfect hashing of whole numbers."""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class PerfectHash:
    """Gives n different numbers the places 0 to n - 1, each its own.

    A key takes a slot if no other key hashes to it; the rest hash again on the next
    level, with new slots. Taken slots are numbered on, so no place stays empty. Keys are
    kept to tell others apart.
    """

    def __init__(self, keys: np.ndarray):
        rest, placed = np.unique(np.asarray(keys, np.int64)), 0
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(rest)
        while len(rest):
            slots = _mixed(rest, len(self.levels)) % np.uint64(2 * len(rest))
            alone = np.bincount(slots.astype(np.int64), minlength=2 * len(rest)) == 1
            places = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            taken = places[slots]
            self.keys[taken[taken >= 0]] = rest[taken >= 0]
            self.levels.append(places.astype(np.int32))
            placed, rest = placed + int(alone.sum()), rest[taken < 0]

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for numbers that are not among the hashed ones."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            at = places[_mixed(keys[open_], level) % np.uint64(len(places))]
            found[open_[at >= 0]] = at[at >= 0]
            open_ = open_[at < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
