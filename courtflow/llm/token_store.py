"""Token ids stored in raw binary shards, with a minimal perfect hash index for lookups by document key.

A store is a directory containing:

- ``tokens-N.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in order of N, the shards hold all documents sorted by ascending ``doc_id``.
- ``index-N.npz``: the :class:`KeyIndex` for partition N, with keys partitioned by xxHash64. Only a key's
  first document in each shard is indexed, so even a heavily skewed key needs few entries.
- ``documents``: a Parquet listing of all documents and their locations, since the index does not store
  keys. Documents with the same key as the previous row are flagged and looked up here.
- ``manifest.json``: the id dtype and the size of each shard. It is written last and commits the store.

Tasks write each file to a temporary path and then move it into place, so task retries are idempotent.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.llm.kernels.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    list_array,
    lengths_to_offsets,
    with_columns,
)
from courtflow.llm.kernels.key_index import LOCATION_DTYPE, KeyIndex
from courtflow.llm.kernels.token_ids import Encoder
from courtflow.sources import paths
from courtflow.sources.feather import INCOMING_DIR, locate

_MANIFEST, _LISTING = "manifest.json", "documents"
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
_LISTING_SCHEMA = f"{_LOCATION_SCHEMA}, is_repeat boolean"
_BLOCK_BYTES = 16 * 2**20
_KEYS_PER_PARTITION = 2**20
_IDS_PER_READ = 2**21
# Sentinel index key for documents with a null id.
_NULL_KEY = -(2**63)
# The seed used by Spark's ``xxhash64``.
_SPARK_SEED = 42


class _StoreDirectory(NamedTuple):
    file_system: fs.FileSystem
    root: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        temp_path = f"{self.root}/{INCOMING_DIR}/{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(temp_path) as sink:
            yield sink
        self.file_system.move(temp_path, f"{self.root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.root}/{name}")

    def index(self, partition_id: int) -> KeyIndex:
        with self.open(_index_name(partition_id)) as source:
            return KeyIndex.from_bytes(source.read())


class TokenStore:
    """Reader for the committed token store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)
        self._folder = _StoreDirectory(*locate(paths.qualify_path(spark, self._path)))
        with self._folder.open(_MANIFEST) as source:
            manifest = json.loads(source.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.shard_starts = lengths_to_offsets(manifest["shard_tokens"])
        self._part_keys = np.array(manifest["index_keys"])
        self._cached_index = lru_cache(maxsize=16)(self._folder.index)

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return _listing(self._spark, self._path).select("doc_id")

    def get(self, doc_id: int | None) -> np.ndarray | None:
        """Return the token ids of the first document with this key, or ``None``. Uses one index probe and one read."""
        key = np.array([_NULL_KEY if doc_id is None else doc_id], "<i8")
        partition_id = int.from_bytes(
            xxhash.xxh64_digest(key, _SPARK_SEED), signed=True
        ) % len(self._part_keys)
        locations = (
            self._cached_index(partition_id).find(key)[1]
            if self._part_keys[partition_id]
            else ()
        )
        return (
            _read_ids(self._folder, self.id_type, locations[:1])
            if len(locations)
            else None
        )

    def read(self, keys: DataFrame, raw: bool = False) -> DataFrame:
        """Use the index to read every stored document whose ``doc_id`` is in ``keys``.

        The result has ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, which is
        an array or, if ``raw`` is set, packed little-endian unsigned 32-bit integers.
        """
        folder = self._folder
        id_type = self.id_type
        shard_starts = self.shard_starts
        key_counts = self._part_keys

        def locate_keys(group_key: tuple, requested: pa.Table) -> pa.Table:
            key_indices, locations = np.zeros(0, np.int64), np.zeros(0, LOCATION_DTYPE)
            if key_counts[group_key[0].as_py()]:
                key_indices, locations = folder.index(group_key[0].as_py()).find(
                    _index_keys(requested)
                )
            return pa.table(
                {"doc_id": requested["doc_id"].take(key_indices)}
                | {name: locations[name] for name in LOCATION_DTYPE.names}
            )

        def fetch_tokens(matches: pa.Table) -> pa.Table:
            matches = matches.sort_by("offset")
            locations = _to_locations(matches)
            ids = _read_ids(folder, id_type, locations).astype("<i4")
            return pa.table(
                {
                    "doc_id": matches["doc_id"],
                    "start": shard_starts[locations["shard"]] + locations["offset"],
                    "n_tokens": matches["n_tokens"],
                    "ids": (binary_array if raw else list_array)(
                        ids, lengths_to_offsets(locations["n_tokens"])
                    ),
                }
            )

        requested = keys.select(F.col("doc_id").cast("bigint")).distinct()
        index_matches = (
            requested.withColumn("part", _index_partition_id(len(key_counts)))
            .groupBy("part")
            .applyInArrow(locate_keys, _LOCATION_SCHEMA)
        )
        duplicates = (
            _listing(self._spark, self._path)
            .filter("is_repeat")
            .withColumn("key", _index_key_column())
        )
        duplicate_matches = join_summary(
            duplicates,
            requested.select(_index_key_column().alias("key")),
            "key",
            "left_semi",
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids " + (
            "binary" if raw else "array<int>"
        )
        return (
            index_matches.union(duplicate_matches.select(*index_matches.columns))
            .withColumn("stretch", F.floor(F.col("offset") / _IDS_PER_READ))
            # Locations are much smaller than the ids they point to, so partitions must not be coalesced by size.
            .repartition(len(key_counts), "shard", "stretch")
            .groupBy("shard", "stretch")
            .applyInArrow(fetch_tokens, schema)
        )


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> TokenStore:
    """Tokenize each full text without special tokens, append ``end_id``, and write a new store at ``path``.

    Null text is treated as empty. Every row is stored: null ids sort first, and rows with the same id are
    ordered by text hash. One shard is written per shuffle partition. Raises ``FileExistsError`` if ``path``
    already exists.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if paths.exists(spark, str(path)):
        raise FileExistsError(path)
    folder = _StoreDirectory(*locate(paths.qualify_path(spark, str(path))))
    folder.file_system.create_dir(paths.join(folder.root, INCOMING_DIR))
    id_type = np.dtype(
        "<u2" if max(Encoder(definition).largest_id, end_id) < 2**16 else "<u4"
    )

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    locations = sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
        partial(_write_shard, folder, definition, id_type, end_id), _LISTING_SCHEMA
    )
    locations.write.parquet(paths.join(path, _LISTING))
    listing = _listing(spark, path)

    # This collects only one row per shard file to the driver.
    shard_stats = (
        listing.groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("docs"))
        .collect()
    )
    shard_sizes = {row.shard: row.ids for row in shard_stats}
    num_partitions = max(
        len(shard_stats),
        sum(row.docs for row in shard_stats) // _KEYS_PER_PARTITION + 1,
    )
    key_counts = _write_index(listing.filter("NOT is_repeat"), folder, num_partitions)
    manifest = {
        "id_type": id_type.str,
        "end_id": end_id,
        "shard_tokens": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
        "index_keys": [
            key_counts.get(partition_id, 0) for partition_id in range(num_partitions)
        ],
    }
    with folder.create(_MANIFEST) as sink:
        sink.write(json.dumps(manifest).encode())
    return TokenStore(spark, path)


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:06d}.npz"


def _listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LISTING_SCHEMA).parquet(paths.join(path, _LISTING))


def _index_key_column() -> Column:
    return F.coalesce("doc_id", F.lit(_NULL_KEY))


def _index_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(_index_key_column()), F.lit(num_partitions))


def _index_keys(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_NULL_KEY).to_numpy()


def _to_locations(table: pa.Table) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [table[name].to_numpy() for name in LOCATION_DTYPE.names], LOCATION_DTYPE
        )
    )


def _write_shard(
    folder: _StoreDirectory,
    definition: str,
    id_type: np.dtype,
    end_id: int,
    batches: Batches,
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(definition)
    tokens_written = 0
    last_key = None
    with folder.create(_shard_name(first_batch["shard"][0].as_py())) as sink:
        for block in rebatch_by_size(chain([first_batch], batches), _BLOCK_BYTES):
            lengths = []
            for ids, offsets in encoder.encode(block["text"]):
                sink.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                lengths.append(np.diff(offsets) + 1)
            offsets = tokens_written + lengths_to_offsets(np.concatenate(lengths))
            keys = _index_keys(block)
            yield with_columns(
                block.select(["doc_id", "shard"]),
                offset=offsets[:-1],
                n_tokens=np.diff(offsets),
                is_repeat=np.append(keys[0] == last_key, keys[1:] == keys[:-1]),
            )
            tokens_written, last_key = offsets[-1], keys[-1]


def _write_index(
    listing: DataFrame, folder: _StoreDirectory, num_partitions: int
) -> dict[int, int]:
    """Write each non-empty index partition and return the key count per partition."""

    def write_partition(group_key: tuple, entries: pa.Table) -> pa.Table:
        index = KeyIndex.of(_index_keys(entries), _to_locations(entries))
        with folder.create(_index_name(group_key[0].as_py())) as sink:
            sink.write(index.to_bytes())
        return pa.table(
            {"part": [group_key[0].as_py()], "keys": [len(index.fingerprints)]}
        )

    by_partition = listing.withColumn(
        "part", _index_partition_id(num_partitions)
    ).groupBy("part")
    return dict(
        by_partition.applyInArrow(write_partition, "part bigint, keys bigint").collect()
    )


def _read_ids(
    folder: _StoreDirectory, id_type: np.dtype, locations: np.ndarray
) -> np.ndarray:
    """Read token ids from one shard, merging adjacent reads. ``locations`` must be sorted by offset."""
    starts = locations["offset"] * id_type.itemsize
    ends = (locations["offset"] + locations["n_tokens"]) * id_type.itemsize
    gaps = np.flatnonzero(starts[1:] != ends[:-1])
    byte_ranges = zip(
        starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist()
    )
    name = _shard_name(locations["shard"][0])
    with folder.open(name) as source:
        content = b"".join(
            source.read_at(end - start, start) for start, end in byte_ranges
        )
    if len(content) != (ends - starts).sum():
        raise OSError(f"{folder.root}/{name} is shorter than its index says.")
    return np.frombuffer(content, id_type)
