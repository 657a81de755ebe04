"""Split texts into words, chunks or shingles. Null text is treated as empty."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtflow.llm.kernels.arrays import as_binary, binary_array, byte_view, text_slices
from courtflow.llm.kernels.hashing import GOLDEN_GAMMA, hash_values, mix64

# Process this much text at a time so that intermediate arrays fit in the CPU cache.
CACHED_BYTES = 2**19

# The flattened parts of all texts in order, and the offsets at which each text's parts begin.
SplitResult = tuple[pa.BinaryArray, np.ndarray]


def lower_ascii(texts: pa.Array) -> pa.StringArray:
    return pc.ascii_lower(as_binary(texts).view(pa.string()))


def words_and_ends(texts: pa.Array) -> SplitResult:
    """Lowercase A-Z and split on ASCII whitespace, appending an empty word as an end-of-text marker."""
    trimmed = pc.ascii_trim_whitespace(lower_ascii(texts))
    terminators = pc.if_else(pc.equal(trimmed, ""), "", " ")
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, terminators, "")
    )
    return words.values.view(pa.binary()), words.offsets.to_numpy().astype(np.int64)


def split_in_slices(
    split_fn: Callable[[pa.Array], SplitResult], texts: pa.Array
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the parts and per-text part counts of one or more texts, splitting in slices to keep copies small."""
    parts, offsets = zip(
        *(
            split_fn(batch.view(pa.string()))
            for batch in text_slices(texts, CACHED_BYTES)
        )
    )
    return pa.chunked_array(parts), np.concatenate(
        [np.diff(batch_offsets) for batch_offsets in offsets]
    )


def build_split_table(pieces: Iterable[bytes]) -> np.ndarray:
    """Build a :func:`split_at_boundaries` lookup table marking byte pairs that are never adjacent in a piece."""
    table = np.ones((256, 256), bool)
    for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        table[left, right] = False
    return table


def split_at_boundaries(
    texts: pa.Array, split_table: np.ndarray, max_length: int | None = None
) -> SplitResult:
    """Split texts losslessly where ``split_table[byte, next_byte]`` is true, and after ``max_length`` bytes."""
    data, offsets = byte_view(texts)
    is_start = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), CACHED_BYTES):
        block = data[start : start + CACHED_BYTES + 1]
        is_start[start + 1 : start + len(block)] = split_table.take(
            block[:-1].astype(np.uint16) << 8 | block[1:]
        )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    if max_length and len(oversized := np.flatnonzero(np.diff(starts) > max_length)):
        for chunk in oversized:
            is_start[starts[chunk] : starts[chunk + 1] : max_length] = True
        starts = np.flatnonzero(is_start)
    return binary_array(data, starts), np.searchsorted(starts, offsets)


def dictionary_encode_chunks(
    chunks: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct chunks and each input chunk's index into it."""
    encoded = chunks.dictionary_encode()
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes. Shorter non-blank texts yield one."""
    sets = []
    for batch in text_slices(texts, CACHED_BYTES):
        words, offsets = words_and_ends(batch)
        ngram_hashes = [hash_values(words)]
        for length in range(1, width):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * GOLDEN_GAMMA + ngram_hashes[0][length:]
            )
        shingles = mix64(ngram_hashes[-1]).view(np.int64)
        for start, num_words in zip(offsets.tolist(), (np.diff(offsets) - 1).tolist()):
            if 0 < num_words < width:
                sets.append(
                    mix64(ngram_hashes[num_words - 1][start : start + 1]).view(np.int64)
                )
            else:
                sets.append(
                    distinct(shingles[start : start + max(num_words - width + 1, 0)])
                )
    return sets
