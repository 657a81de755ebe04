"""Language-agnostic text quality features that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtflow.llm.kernels.arrays import byte_view, segment_sums, text_slices
from courtflow.llm.kernels.hashing import hash_values, mix64
from courtflow.llm.kernels.splitting import CACHED_BYTES, words_and_ends

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+/=@\\^_`|~",
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)
TEXT_FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, "shortness")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`TEXT_FEATURES` per text, each computed on the full text and in the range [0, 1]."""
    return np.vstack(
        [
            np.column_stack(_compute_features(batch))
            for batch in text_slices(texts, CACHED_BYTES)
        ]
    )


def _compute_features(texts: pa.BinaryArray) -> list[np.ndarray]:
    words, offsets = words_and_ends(texts)
    hashes = hash_values(words)
    lengths = pc.binary_length(words).to_numpy()
    counts = np.diff(offsets)
    next_hashes = np.where(lengths > 0, np.roll(hashes, -1), 0)
    lines = pc.split_pattern(texts, "\n")
    return [
        *_byte_class_ratios(texts),
        segment_sums(((lengths > 0) & (lengths <= 3)).astype(np.int64), offsets)
        / counts,
        segment_sums((lengths > 20).astype(np.int64), offsets) / counts,
        *_repetition_ratios(hashes, offsets),
        _repetition_ratios(mix64(hashes) + next_hashes, offsets)[0],
        _repetition_ratios(hash_values(lines.values), lines.offsets.to_numpy())[0],
        1 / counts,
    ]


def _byte_class_ratios(texts: pa.BinaryArray) -> np.ndarray:
    data, offsets = byte_view(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class[data]
    class_positions = (
        np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_CLASSES))
    )
    return np.array(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions]
    ) / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's duplicate ratio, overall and for its most frequent value. Segments must be non-empty."""
    counts = np.diff(offsets)
    segment_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_keys = np.sort(segment_ids << 44 | hashes >> 20)
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    max_run_lengths = np.maximum.reduceat(np.diff(run_starts), run_offsets[:-1])
    return 1 - np.diff(run_offsets) / counts, (max_run_lengths - 1) / counts
