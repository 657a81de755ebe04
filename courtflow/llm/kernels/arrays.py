"""Utilities for ragged arrays (a flat array plus segment offsets) and size-bounded batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each segment so that ascending integers compress well. Segments must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Invert :func:`delta_encode` for any subset of its segments. The cumulative sum may safely wrap around."""
    cumulative = np.cumsum(deltas)
    starts = offsets[:-1]
    return cumulative - np.repeat(cumulative[starts] - deltas[starts], np.diff(offsets))


def as_binary(values: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Convert strings or bytes to a single binary array, replacing nulls with empty values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(pa.binary()).fill_null(b"")


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    values = as_binary(values)
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of ``data``, regardless of dtype."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices, ending each as soon as its total size reaches or exceeds ``target_size``."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)), len(sizes)
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[pa.BinaryArray]:
    """Split an array of texts into consecutive slices of about ``target_bytes`` each."""
    texts = as_binary(texts)
    return (texts[span] for span in slices_by_size(_row_sizes(texts), target_bytes))


def rebatch_by_size(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` each. Texts are never split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = _row_sizes(batch["text"])
        while len(batch):
            span = next(slices_by_size(sizes, remaining_bytes))
            buffered.append(batch[span])
            remaining_bytes -= sizes[span].sum()
            batch = batch[span.stop :]
            sizes = sizes[span.stop :]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def with_columns(batch: pa.RecordBatch | pa.Table, **columns):
    """Return a new batch with the given columns. Replaced columns keep their position; new ones are appended."""
    return type(batch).from_pydict(
        dict(zip(batch.column_names, batch.columns)) | columns
    )


def _row_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
