"""One partition of a token store's index, mapping document keys to the locations of their token ids."""

import io
from typing import NamedTuple

import numpy as np

from courtflow.llm.kernels.arrays import lengths_to_offsets, segment_positions
from courtflow.llm.kernels.hashing import mix64
from courtflow.llm.kernels.perfect_hash import PerfectHash
from courtflow.llm.kernels.ranked_bits import RankedBits

LOCATION_DTYPE = np.dtype([("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")])


class KeyIndex(NamedTuple):
    """A minimal perfect hash index in which each key's slot stores its fingerprint and locations.

    An unknown key may also hash to a slot, but fails the fingerprint check. Fingerprints are a bijection of
    64-bit keys, so there are no false positives. Slot ``i``'s locations are ``places[firsts[i]:firsts[i + 1]]``.
    """

    slot_of: PerfectHash
    fingerprints: np.ndarray
    firsts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, locations: np.ndarray) -> "KeyIndex":
        perfect_hash = PerfectHash.of(keys)
        slots = perfect_hash.slots(keys)
        order = np.lexsort((locations["offset"], locations["shard"], slots))
        offsets = lengths_to_offsets(np.bincount(slots)).astype("<i4")
        return cls(
            perfect_hash, mix64(keys[order[offsets[:-1]]]), offsets, locations[order]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "KeyIndex":
        level_sizes, words, *arrays = np.load(io.BytesIO(content)).values()
        return cls(PerfectHash(level_sizes, RankedBits(words)), *arrays)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        arrays = {
            "fingerprints": self.fingerprints,
            "firsts": self.firsts,
            "places": self.places,
        }
        np.savez(
            buffer,
            levels=self.slot_of.level_sizes,
            words=self.slot_of.bits.words,
            **arrays
        )
        return buffer.getvalue()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return all matches as parallel arrays of indices into ``keys`` and locations."""
        slots = self.slot_of.slots(keys)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[self.fingerprints[slots[matches]] == mix64(keys[matches])]
        starts = self.firsts[slots[matches]]
        counts = self.firsts[slots[matches] + 1] - starts
        return (
            np.repeat(matches, counts),
            self.places[np.repeat(starts, counts) + segment_positions(counts)],
        )
