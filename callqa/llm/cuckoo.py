"""Cuckoo filters: compact sets of hashed keys that allow removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.8
MAX_ROUNDS = 60
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and first bucket of each 64-bit key."""
    return (keys & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1), (keys >> np.uint64(20)).astype(np.int64) & (buckets - 1)


def _other(prints: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """The second bucket of a fingerprint, given either of the two."""
    return bucket ^ (((prints * _MIX) >> np.uint64(30)).astype(np.int64) & (buckets - 1))


class CuckooFilter:
    """Holds keys in tables of four-slot buckets; when one is full, the next is added.

    ``holds`` is always true for a key inside and rarely (about once in 4,000) for
    another.  Only keys that are inside may be removed.
    """

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys."""
        if not len(keys) or (self.tables and self._fill(self.tables[-1], keys)):
            return
        buckets = 1 << max(2, int(np.ceil(np.log2(len(keys) / SLOTS / MAX_LOAD))))
        while not self._fill(table := np.zeros((buckets, SLOTS), np.uint16), keys):
            buckets *= 2
        self.tables.append(table)

    @staticmethod
    def _fill(table: np.ndarray, keys: np.ndarray) -> bool:
        """Place keys in one table, moving others to their second bucket; a table without room for all is left as it was."""
        if np.count_nonzero(table) + len(keys) > MAX_LOAD * table.size:
            return False
        before, random = table.copy(), np.random.default_rng(0)
        prints, bucket = _places(keys, len(table))
        for _ in range(MAX_ROUNDS):
            for _ in range(2):  # either bucket, before any other fingerprint must move
                order = np.argsort(bucket, kind="stable")
                prints, bucket = prints[order], bucket[order]
                first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else bucket
                turn = np.arange(len(bucket)) - np.repeat(first, np.diff(np.r_[first, len(bucket)]))
                taken = table[bucket] != 0
                fits = turn < SLOTS - taken.sum(axis=1)
                slot = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), turn[fits]]
                table[bucket[fits], slot] = prints[fits]
                prints, bucket = prints[~fits], _other(prints[~fits], bucket[~fits], len(table))
                if not len(prints):
                    return True
            one = np.unique(bucket, return_index=True)[1]
            slot = random.integers(0, SLOTS, len(one))
            table[bucket[one], slot], prints[one] = prints[one], table[bucket[one], slot]
            bucket[one] = _other(prints[one], bucket[one], len(table))
        table[:] = before
        return False

    def _find(self, keys: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Position of each key's fingerprint in the table's slots, or -1."""
        prints, bucket = _places(keys, len(table))
        at = np.full(len(keys), -1, np.int64)
        for place in (bucket, _other(prints, bucket, len(table))):
            same = table[place] == prints[:, None]
            at = np.where((at < 0) & same.any(axis=1), place * SLOTS + same.argmax(axis=1), at)
        return at

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            found |= self._find(keys, table) >= 0
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take out distinct keys that are inside."""
        for table in self.tables:
            while len(keys):
                at = self._find(keys, table)
                slots, one = np.unique(at, return_index=True)
                one = one[slots >= 0]
                if not len(one):
                    break
                table.reshape(-1)[at[one]] = 0
                keys = np.delete(keys, one)
