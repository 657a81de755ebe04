"""A bitset of small integers with constant-time rank queries."""

import numpy as np


class RankedBits:
    def __init__(self, words: np.ndarray):
        self.words = words
        popcounts = np.bitwise_count(words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    @classmethod
    def of(cls, members: np.ndarray, size: int) -> "RankedBits":
        """Build a bitset from ``members``, which must all be less than ``size``."""
        words = np.zeros(size // 64 + 1, np.uint64)
        np.bitwise_or.at(words, members >> 6, _bit_mask(members))
        return cls(words)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values present in the set, and their ranks (counts of smaller members)."""
        words = self.words.take(values >> 6)
        masks = _bit_mask(values)
        found = np.flatnonzero(words & masks != 0)
        rank_in_word = np.bitwise_count(
            words.take(found) & (masks.take(found) - np.uint64(1))
        )
        return (
            found,
            self._before.take(values.take(found) >> 6).astype(np.int64) + rank_in_word,
        )


def _bit_mask(values: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (values & 63).astype(np.uint64)
