"""Tests for jump consistent hashing against the reference implementation from the paper."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtflow.llm.corpus import read_corpus_table
from courtflow.llm.queries import SHARDS, shard_assignments
from courtflow.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.plans import get_physical_plan, find_shuffles
from tests.support.tables import read_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert to_sorted_tuples(rows, "shard", "slot") == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.usefixtures("side_by_side")
def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 8, 9, 17, 1000, 2**20)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    shards_df = keys_df.select(
        "key",
        *(
            jump_hash(F.col("key"), count).alias(f"of_{count}")
            for count in shard_counts
        ),
    )
    assert to_sorted_tuples(shards_df) == sorted(
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    )


@pytest.mark.usefixtures("side_by_side")
def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    reassigned_counts = Counter(
        to_sorted_tuples(
            find_reassigned_rows(spark.range(20_000), 16, 20, key="id"), "new_shard"
        )
    )
    assert reassigned_counts == {
        (shard,): pytest.approx(1000, rel=0.12) for shard in range(16, 20)
    }


@pytest.mark.usefixtures("side_by_side")
def test_edge_cases_get_contiguous_slots_regardless_of_partitioning(spark, tmp_path):
    rows = [
        *make_edge_case_rows(100),
        *[(7, "hot key")] * 30,
        *((None, f"text {index}") for index in range(20)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "slot", F.lit("replaced")
    )
    actual = to_rows(assign_shards(docs, 4))
    assert len(actual) == len(rows) and actual[0]["hash"] == "own hash"
    assert_contiguous_slots(actual)
    assert to_sorted_tuples(assign_shards(docs.repartition(5), 4)) == to_sorted_tuples(
        actual
    )
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 4)
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == to_sorted_tuples(actual, "doc_id", "shard")


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_shard_assignments_of_full_documents(spark, season_dir):
    expected_df = assign_shards(
        read_corpus_table(spark, season_dir, "documents"), SHARDS
    )
    assignment_columns = ("doc_id", "shard", "slot")
    assert to_sorted_tuples(
        shard_assignments(spark, season_dir), *assignment_columns
    ) == to_sorted_tuples(expected_df, *assignment_columns)


@pytest.mark.usefixtures("side_by_side")
def test_query_plan_and_output_on_full_table(spark, season_dir):
    assignments_df = shard_assignments(spark, season_dir)
    plan = get_physical_plan(assignments_df)
    actual = to_rows(assignments_df)
    assert not re.search("Python|Arrow|SinglePartition", plan)
    assert sum("text#" in shuffle for shuffle in find_shuffles(plan)) == 1
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_rows(season_dir, "documents")
    ]
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    )
    assert to_sorted_tuples(actual, "doc_id", "size", "text_crc32", "law") == expected
    assert all(row["grown_shard"] in (row["shard"], 16) for row in actual)
    assert_contiguous_slots(actual)
