"""Vectorised 64-bit hashing that is deterministic across machines."""

import numpy as np
import pyarrow as pa

from courtflow.llm.kernels.arrays import (
    byte_view,
    lengths_to_offsets,
    segment_positions,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix 64-bit integers with SplitMix64. This is a bijection for each seed, so it adds no collisions."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value's full contents."""
    data, offsets = byte_view(values)
    lengths = np.diff(offsets)
    hashes = _hash_parts(data, offsets[:-1], lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) // 8
    starts = np.repeat(offsets[long_indices], extra_blocks) + 8 * (
        segment_positions(extra_blocks) + 1
    )
    block_hashes = _hash_parts(
        data, starts, np.repeat(offsets[long_indices + 1], extra_blocks) - starts
    )
    hashes[long_indices] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes


def _hash_parts(
    data: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Hash 8-byte blocks. Salting with the remaining length encodes position, so the hashes can be summed."""
    return mix64(
        read_uint64(data, starts, remaining_bytes)
        + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    )


def hash_partition(
    hashes: np.ndarray, num_partitions: int
) -> list[tuple[int, np.ndarray]]:
    """Partition row indices by hash, returning each non-empty partition's id and its ascending indices."""
    partition_ids, order, offsets = hash_partition_arrays(hashes, num_partitions)
    return list(zip(partition_ids.tolist(), np.split(order, offsets[1:-1])))


def hash_partition_arrays(
    hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return :func:`hash_partition` as arrays: non-empty partition ids, indices sorted by partition, and offsets."""
    partition_ids = (hashes % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    sorted_ids = partition_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return sorted_ids[starts], order, np.append(starts, len(order))
