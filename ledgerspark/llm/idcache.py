"""Ranges of flat arrays, and a memory of the token ids of strings met before."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Strings whose ids a Python worker keeps, and how many it gathers before sorting them in.
KEPT, RECENT = 400_000, 50_000


def flat(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as one array and their offsets."""
    return np.frombuffer(b"".join(values), np.uint8), np.concatenate(([0], np.cumsum([len(v) for v in values], dtype=np.int64)))


def take(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``which`` of a flat array one after the other, and where each starts."""
    sizes = offsets[which + 1] - offsets[which]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(offsets[which] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


class IdCache:
    """Token ids by the hash of their string: the latest in a dictionary, the others in sorted arrays."""

    def __init__(self):
        self.recent: dict[int, bytes] = {}
        self.keys, self.values, self.offsets = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, keys: np.ndarray, encode: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The int32 ids of all ``keys`` one after the other, and the offsets of each.

        ``encode`` gets the indexes of the keys not met before and gives their ids as bytes.
        """
        place = np.full(len(keys), -1)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            place[self.keys[place] != keys] = -1
        old, old_at = take(self.values, self.offsets, place[place >= 0])
        rest = np.flatnonzero(place < 0)
        names = keys[rest].tolist()
        new = np.array([name not in self.recent for name in names], bool)
        self.recent.update(zip(keys[rest[new]].tolist(), encode(rest[new])))
        found = [self.recent[name] for name in names]
        order = np.empty(len(keys), np.int64)
        order[place >= 0] = np.arange(len(old_at) - 1)
        order[rest] = len(old_at) + np.arange(len(rest))
        offsets = np.concatenate((old_at, len(old) + np.cumsum([0] + [len(f) // 4 for f in found], dtype=np.int64)))
        self.tidy()
        return take(np.concatenate((old, np.frombuffer(b"".join(found), np.int32))), offsets, order)

    def tidy(self) -> None:
        """Sorts the dictionary's entries in when there are many; starts anew when all are too many."""
        if len(self.recent) < RECENT:
            return
        if len(self.keys) > KEPT:
            self.__init__()
            return
        keys = np.concatenate((self.keys, np.fromiter(self.recent, np.uint64, len(self.recent))))
        sizes = np.concatenate((np.diff(self.offsets), [len(v) // 4 for v in self.recent.values()]))
        values = np.concatenate((self.values, np.frombuffer(b"".join(self.recent.values()), np.int32)))
        order = np.argsort(keys)
        self.values, self.offsets = take(values, np.concatenate(([0], np.cumsum(sizes))), order)
        self.keys, self.recent = keys[order], {}


@lru_cache(maxsize=1)
def worker_cache(vocabulary: str) -> IdCache:
    """The memory that the tasks of one Python worker share while they use the same vocabulary."""
    return IdCache()
