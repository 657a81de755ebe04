"""Exact deduplication using Grace hash partitioning.

Records are hash-partitioned into spill files in shared storage. Each file that fits in memory is a
bucket, which one task deduplicates with an open-addressing table that compares full texts. Oversized
files are repartitioned with a new hash seed. Duplicates are merged locally before every shuffle, so a
hot key, such as a text making up a third of the corpus, shrinks at each level instead of overloading a task.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.corpus import ROW_KEY_FIELD, keep_and_deduplicate, row_key
from courtflow.llm.kernels.arrays import (
    ROW_BYTES,
    Batches,
    as_binary,
    rebatch_by_size,
    byte_view,
    with_columns,
)
from courtflow.llm.kernels.memory import releases_memory
from courtflow.llm.kernels.open_addressing import find_representatives
from courtflow.llm.kernels.splitting import lower_ascii
from courtflow.llm.workspace import Staged, Workspace
from courtflow.sources.scratch import materialize

# A record represents ``group_size`` duplicate rows, of which ``keep_id`` is retained. Merging duplicates sets
# both columns to the group-level values and sets ``leader`` to the record whose row is retained.
_GROUP_SCHEMA = "record bigint, leader bigint, keep_id bigint, group_size bigint"
_RECORD_SCHEMA = f"{_GROUP_SCHEMA}, text binary, digest binary"
_GROUP_COLUMNS = ["record", "leader", "keep_id", "group_size"]
_RECORD_COLUMNS = [*_GROUP_COLUMNS, "text", "digest"]


def find_exact_duplicates(docs: DataFrame, bucket_bytes: int = 32 * 2**20) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest ``doc_id`` per group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text) and ``row_key``. Null text is treated as empty and a null id sorts lowest.
    Repeated rows are all counted, and exactly one row per group is kept. Each task holds about
    ``bucket_bytes`` of text in memory, or four times the longest text if that is larger.
    """
    rows = docs.select(
        row_key().alias("row_key"),
        "text",
        F.monotonically_increasing_id().alias("record"),
    )
    records = rows.withColumns(
        {
            "leader": F.col("record"),
            "keep_id": F.col("row_key.doc_id"),
            "group_size": F.lit(1).cast("bigint"),
        }
    ).select("row_key", *_GROUP_COLUMNS, "text")
    with Workspace(docs.sparkSession, "exact-dedup") as workspace:
        merged = records.mapInArrow(
            partial(_normalise_and_deduplicate, bucket_bytes),
            f"{ROW_KEY_FIELD}, {_RECORD_SCHEMA}",
        )
        return materialize(
            _resolve(merged, workspace, bucket_bytes, level=0).select(
                "row_key.doc_id",
                "keep_id",
                "group_size",
                (F.col("record") == F.col("leader")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
                "row_key",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the kept row of each :func:`find_exact_duplicates` group, with all its columns."""
    return keep_and_deduplicate(docs, find_exact_duplicates(docs).filter("kept"))


def _resolve(
    merged: DataFrame, workspace: Workspace, bucket_bytes: int, level: int
) -> DataFrame:
    """Resolve locally merged records to their global duplicate groups, recursing on oversized partitions."""
    size = F.octet_length("text").cast("bigint") + ROW_BYTES
    records, _, metrics = workspace.stage(
        merged, total=F.zeroifnull(F.sum(size)), longest=F.zeroifnull(F.max(size))
    )
    max_bytes = max(bucket_bytes, 4 * metrics["longest"])
    leaders = records.filter("record = leader").select(
        *_RECORD_COLUMNS, size.alias("size")
    )
    spill = workspace.stage(
        leaders.repartition(
            2 * metrics["total"] // max_bytes + 1, F.xxhash64("digest", F.lit(level))
        )
    )

    oversized_files = _find_oversized_files(spill, max_bytes)
    is_oversized = F.col("_metadata.file_name").isin(oversized_files)
    buckets = (
        merged.sparkSession.read.format("binaryFile")
        .load(spill.path)
        .filter(~is_oversized)
    )
    groups = buckets.select("content").mapInArrow(_deduplicate_buckets, _GROUP_SCHEMA)
    if oversized_files:
        overflow = (
            spill.rows.filter(is_oversized)
            .select(*_RECORD_COLUMNS)
            .mapInArrow(partial(_deduplicate_blocks, max_bytes), _RECORD_SCHEMA)
        )
        groups = groups.unionByName(
            _resolve(overflow, workspace, max_bytes, level + 1).select(*_GROUP_COLUMNS)
        )

    members = records.withColumnRenamed("leader", "nearby_leader").drop(
        "text", "keep_id", "group_size"
    )
    return members.join(
        groups.withColumnRenamed("record", "nearby_leader"), "nearby_leader"
    ).drop("nearby_leader")


def _find_oversized_files(spill: Staged, max_bytes: int) -> list[str]:
    file_sizes = spill.rows.groupBy("_metadata.file_name").agg(
        F.sum("size").alias("size")
    )
    return [name for name, _ in file_sizes.filter(F.col("size") > max_bytes).collect()]


@releases_memory
def _normalise_and_deduplicate(block_bytes: int, batches: Batches) -> Batches:
    for block in rebatch_by_size(batches, block_bytes // 2):
        texts = as_binary(lower_ascii(block["text"]))
        digests = pa.array(
            [hashlib.sha256(text.as_buffer()).digest() for text in texts], pa.binary()
        )
        yield _merge_duplicates(with_columns(block, text=texts, digest=digests))


@releases_memory
def _deduplicate_blocks(block_bytes: int, batches: Batches) -> Batches:
    return map(_merge_duplicates, rebatch_by_size(batches, block_bytes))


@releases_memory
def _deduplicate_buckets(files: Batches) -> Batches:
    for content in (content for batch in files for content in batch["content"]):
        bucket = ParquetFile(pa.BufferReader(content.as_buffer())).read(
            _RECORD_COLUMNS, use_threads=False
        )
        yield from _merge_duplicates(bucket.combine_chunks()).select(
            _GROUP_COLUMNS
        ).to_batches()


def _merge_duplicates(records: pa.RecordBatch | pa.Table):
    """Merge records with identical text into groups, setting ``text`` to null on all but each group's leader."""
    digest_prefixes = byte_view(records["digest"])[0].view(np.uint64)[::4]
    group_ids = find_representatives(as_binary(records["text"]), digest_prefixes)
    sort_order = (
        pc.sort_indices(records, [("keep_id", "descending")])
        .to_numpy()
        .astype(np.int64)
    )
    leader_ranks = np.full(len(records), len(records))
    group_sizes = np.zeros(len(records), np.int64)
    np.minimum.at(leader_ranks, group_ids[sort_order], np.arange(len(records)))
    np.add.at(group_sizes, group_ids, records["group_size"].to_numpy())
    leader_indices = sort_order[leader_ranks[group_ids]]
    return with_columns(
        records,
        leader=records["record"].take(leader_indices),
        keep_id=records["keep_id"].take(leader_indices),
        group_size=group_sizes[group_ids],
        text=pc.if_else(
            leader_indices == np.arange(len(records)), records["text"], None
        ),
    )
