"""A minimal perfect hash function built from cascading bitmaps (BBHash; Limasset et al., 2017)."""

from typing import NamedTuple

import numpy as np

from courtflow.llm.kernels.hashing import mix64
from courtflow.llm.kernels.ranked_bits import RankedBits

# Two bits per remaining key at each level gives an average of 3.3 bits per key and 1.6 probes per lookup.
_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps n distinct 64-bit keys one-to-one onto ``range(n)`` without storing them.

    Each level is a bitmap. A key with no collision sets its bit; colliding keys fall through to the
    next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    level_sizes: np.ndarray
    bits: RankedBits

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        pending = np.unique(keys)
        level_sizes = []
        set_bits = [np.zeros(0, np.int64)]
        while len(pending):
            size = _BITS_PER_KEY * len(pending) + 64
            positions = _hash_to_slots(pending, len(level_sizes), size)
            is_unique = np.bincount(positions)[positions] == 1
            set_bits.append(positions[is_unique] + sum(level_sizes))
            level_sizes.append(size)
            pending = pending[~is_unique]
        return cls(
            np.array(level_sizes, np.int64),
            RankedBits.of(np.concatenate(set_bits), sum(level_sizes)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            found, ranks = self.bits.find(
                _hash_to_slots(keys[pending], level, size) + level_offset
            )
            slots[pending[found]] = ranks
            pending = np.delete(pending, found)
            level_offset = level_offset + size
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys, level + 1) % np.uint64(size)).astype(np.int64)
