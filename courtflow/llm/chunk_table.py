"""Compute a value once per distinct chunk of a corpus and join it back by position.

One row per word would be several times the size of the corpus. Instead, documents are stored in
dictionary-encoded blocks, each with its distinct chunks and a chunk index for every position. Only the chunks
are shuffled: to the table shard that owns them, and back with their values. Positions are never shuffled, and
even the most frequent word adds only one entry per block to its shard.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.kernels.arrays import (
    Batches,
    as_binary,
    binary_array,
    rebatch_by_size,
    byte_view,
    lengths_to_offsets,
    with_columns,
)
from courtflow.llm.kernels.hashing import hash_partition, hash_values
from courtflow.llm.kernels.memory import release_memory, releases_memory
from courtflow.llm.kernels.splitting import (
    SplitResult,
    dictionary_encode_chunks,
    split_in_slices,
)
from courtflow.llm.workspace import materialize_bucketed

BLOCK_BYTES = 16 * 2**20

_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths binary, codes binary, chunks binary, chunk_bytes bigint"
_MESSAGE_SCHEMA = "block bigint, shard bigint, packed binary"


class Block(NamedTuple):
    """A decoded block. For document ``i``, ``codes[offsets[i]:offsets[i + 1]]`` indexes ``chunks`` and ``values``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: np.ndarray
    chunks: pa.BinaryArray
    values: pa.BinaryArray


class ChunkedCorpus:
    """Documents chunked by ``split`` and stored in blocks of about ``block_bytes`` in the shared folder."""

    def __init__(
        self,
        docs: DataFrame,
        split: Callable[[pa.Array], SplitResult],
        block_bytes: int = BLOCK_BYTES,
    ):
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        encoded = texts.mapInArrow(
            partial(_encode_batches, split, block_bytes), _BLOCK_SCHEMA
        )
        self._blocks = materialize_bucketed(
            encoded.withColumn("block", F.monotonically_increasing_id()), "block"
        )
        chunk_bytes = self._blocks.agg(F.zeroifnull(F.sum("chunk_bytes"))).first()[0]
        self._shards = max(
            2 * chunk_bytes // block_bytes,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

    def compute(
        self, value_fn: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> DataFrame:
        """Build responses for :meth:`join_back` by passing each distinct chunk to ``value_fn`` exactly once."""

        def handle_requests(requests: pa.Table) -> pa.Table:
            return _process_requests(requests, value_fn)

        return self._requests().applyInArrow(handle_requests, _MESSAGE_SCHEMA)

    def look_up(self, table: DataFrame, default: bytes) -> DataFrame:
        """Build responses for :meth:`join_back` from a lookup table of any size with binary ``chunk`` and ``value``."""
        shards = np.uint64(self._shards)

        @F.arrow_udf("bigint")
        def assign_shards(chunks: pa.Array) -> pa.Array:
            return pa.array((hash_values(chunks) % shards).astype(np.int64))

        def handle_requests(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            chunks = as_binary(lookup["chunk"])
            values = as_binary(lookup["value"])
            return _process_requests(
                requests,
                lambda requested: values.take(pc.index_in(requested, chunks)).fill_null(
                    default
                ),
            )

        sharded = table.select("chunk", "value", assign_shards("chunk").alias("shard"))
        return (
            self._requests()
            .cogroup(sharded.groupBy("shard"))
            .applyInArrow(handle_requests, _MESSAGE_SCHEMA)
        )

    def join_back(
        self, responses: DataFrame, transform: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Join chunk values back to their blocks and return the rows that ``transform`` produces for each block."""

        def join_block(encoded_block: pa.Table, block_responses: pa.Table) -> pa.Table:
            result = transform(_decode_block(encoded_block, block_responses))
            release_memory()
            return result

        return (
            self._blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(join_block, schema)
        )

    def _requests(self):
        requests = self._blocks.select("block", "chunks").mapInArrow(
            partial(_build_requests, self._shards), _MESSAGE_SCHEMA
        )
        # Packed chunks are small but expensive to process, so their partitions must not be coalesced by size.
        return requests.repartition(self._shards, "shard").groupBy("shard")


@releases_memory
def _encode_batches(
    split: Callable[[pa.Array], SplitResult], block_bytes: int, batches: Batches
) -> Batches:
    for block in rebatch_by_size(batches, block_bytes):
        yield _encode_block(split, block)
        release_memory()


def _encode_block(
    split: Callable[[pa.Array], SplitResult], block: pa.RecordBatch
) -> pa.RecordBatch:
    parts, lengths = split_in_slices(split, block["text"])
    chunks, codes = _sort_by_frequency(*dictionary_encode_chunks(parts))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "lengths": [_compress(_to_byte_planes(lengths))],
            "codes": [_compress(_to_byte_planes(codes))],
            "chunks": [_serialize_values(chunks)],
            "chunk_bytes": [chunks.nbytes],
        }
    )


def _sort_by_frequency(
    chunks: pa.BinaryArray, codes: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Assign small codes to frequent chunks and sort within frequency buckets, so codes and chunks compress well."""
    sort_keys = pa.table(
        {"frequency": np.log2(np.bincount(codes)).astype(np.int8), "chunk": chunks}
    )
    order = pc.sort_indices(
        sort_keys, [("frequency", "descending"), ("chunk", "ascending")]
    ).to_numpy()
    new_codes = np.empty(len(order), np.int32)
    new_codes[order] = np.arange(len(order))
    return chunks.take(order), new_codes[codes]


@releases_memory
def _build_requests(shards: int, batches: Batches) -> Batches:
    for block in (row for batch in batches for row in batch.to_pylist()):
        chunks = _deserialize_values(block["chunks"])
        if partitions := hash_partition(hash_values(chunks), shards):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block["block"],
                        "shard": shard,
                        "packed": _serialize_values(chunks.take(indices), indices),
                    }
                    for shard, indices in partitions
                ]
            )


def _process_requests(
    requests: pa.Table, value_fn: Callable[[pa.BinaryArray], pa.BinaryArray]
) -> pa.Table:
    if not len(requests):
        return requests
    release_memory()
    requested, indices = zip(
        *map(_deserialize_with_indices, requests["packed"].to_pylist())
    )
    chunks, codes = dictionary_encode_chunks(pa.concat_arrays(requested))
    values = value_fn(chunks)
    codes_by_request = np.split(
        codes, lengths_to_offsets([len(part) for part in requested])[1:-1]
    )
    return with_columns(
        requests,
        packed=[
            _serialize_values(values.take(req_codes), req_indices)
            for req_codes, req_indices in zip(codes_by_request, indices)
        ],
    )


def _decode_block(encoded_block: pa.Table, responses: pa.Table) -> Block:
    lengths, codes = (
        _from_byte_planes(zstandard.decompress(encoded_block[name][0].as_py()))
        for name in ("lengths", "codes")
    )
    chunks = values = _deserialize_values(encoded_block["chunks"][0].as_py())
    if len(chunks):
        parts, indices = zip(
            *map(_deserialize_with_indices, responses["packed"].to_pylist())
        )
        values = pa.concat_arrays(parts).take(
            np.argsort(np.concatenate(indices), kind="stable")
        )
    return Block(
        encoded_block["doc_ids"][0].values,
        lengths_to_offsets(lengths),
        codes,
        chunks,
        values,
    )


def _serialize_values(
    values: pa.BinaryArray, indices: np.ndarray | None = None
) -> bytes:
    """Serialize and compress values, delta-encoding the ascending ``indices`` of their chunks within the block."""
    data, offsets = byte_view(values)
    deltas = np.diff(np.arange(len(values)) if indices is None else indices, prepend=0)
    return _compress(
        len(values).to_bytes(4, "little"),
        _to_byte_planes(deltas),
        _to_byte_planes(np.diff(offsets)),
        data,
    )


def _deserialize_values(packed: bytes) -> pa.BinaryArray:
    return _deserialize_with_indices(packed)[0]


def _deserialize_with_indices(packed: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    buffer = np.frombuffer(zstandard.decompress(packed), np.uint8)
    section_bytes = 4 * int.from_bytes(buffer[:4], "little")
    deltas, lengths, data = np.split(buffer[4:], [section_bytes, 2 * section_bytes])
    return binary_array(
        data, lengths_to_offsets(_from_byte_planes(lengths))
    ), np.cumsum(_from_byte_planes(deltas))


def _compress(*sections: bytes | np.ndarray) -> bytes:
    """Compress the sections into one Zstandard frame, with separate entropy tables for each section."""
    stream = zstandard.ZstdCompressor(level=3).compressobj(size=sum(map(len, sections)))
    parts = [
        stream.compress(section) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in sections
    ]
    return b"".join([*parts, stream.flush()])


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, least significant first, so small values compress much better."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.flatten().view("<i4")
