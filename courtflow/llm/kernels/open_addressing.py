"""An open-addressing hash table with linear probing and vectorised bulk insertion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_representatives(values: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """For each value, return the index of the representative of its duplicate group.

    Hashes only select slots and skip comparisons; equality is checked on full values. Equal values probe the
    same slots in the same iterations, so they all resolve to the first slot that one of them occupies.
    """
    capacity = 2 << len(values).bit_length()
    table = np.full(capacity, -1)
    representatives = np.empty(len(values), np.int64)
    pending = np.arange(len(values))
    slots = (hashes % np.uint64(capacity)).astype(np.int64)
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        entries = table[slots]
        resolved = entries == pending
        same_hash = ~resolved & (hashes[entries] == hashes[pending])
        resolved[same_hash] = np.asarray(
            pc.equal(values.take(entries[same_hash]), values.take(pending[same_hash]))
        )
        representatives[pending[resolved]] = entries[resolved]
        pending = pending[~resolved]
        slots = (slots[~resolved] + 1) % capacity
    return representatives
