"""Test Grace hash deduplication against an in-memory reference implementation."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.parquet import read_table

from courtflow.llm import exact_dedup, queries
from courtflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from courtflow.llm.kernels.open_addressing import find_representatives
from courtflow.sources.scratch import materialize
from tests.llm.texts import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.plans import get_physical_plan, find_shuffles


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        group = {
            "keep_id": ids[0],
            "group_size": len(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        yield from (
            group | {"doc_id": doc_id, "kept": rank == 0}
            for rank, doc_id in enumerate(ids)
        )


@given(st.lists(st.binary(max_size=3), max_size=40))
def test_hash_table_compares_values_on_collision(values):
    colliding_hashes = np.array([len(value) % 2 for value in values], np.uint64)
    representatives = find_representatives(
        pa.array(values, pa.binary()), colliding_hashes
    )
    assert [values[position] for position in representatives] == values
    assert len(set(representatives)) == len(set(values))


@pytest.mark.usefixtures("side_by_side")
def test_handles_edge_case_rows_and_ignores_only_ascii_case(spark):
    rows = [
        *make_edge_case_rows(100),
        (1, "Éa"),
        (2, "ÉA"),
        (3, "éa"),
        (4, "éa "),
        (-5, "A TEXT without an id"),
        (2**62, "A"),
    ]
    actual = find_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(actual.drop("row_key"), list(brute_force_dedup(rows)))


def test_repartitions_oversized_bucket_with_hot_key(spark, monkeypatch):
    levels = []
    original_resolve = exact_dedup._resolve

    def spy_resolve(merged, workspace, bucket_bytes, level):
        levels.append(level)
        return original_resolve(merged, workspace, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_resolve", spy_resolve)
    rows = [
        (doc_id, generate_text(40, doc_id % 100 if doc_id % 3 else 0))
        for doc_id in range(150)
    ]
    actual = find_exact_duplicates(documents(spark, rows), bucket_bytes=3000)
    assert_same_rows(actual.drop("row_key"), list(brute_force_dedup(rows)))
    assert max(levels) >= 1


@pytest.mark.usefixtures("side_by_side")
def test_drop_duplicates_keeps_one_full_row_per_group_and_shuffles_rows_once(
    wide_spark,
):
    rows = [
        (1, "a", "x"),
        (2, "A", "y"),
        (2, "A", "z"),
        (2, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = materialize(with_conflicting_columns(documents(wide_spark, rows)))
    deduplicated = drop_exact_duplicates(docs)
    assert (
        len(find_shuffles(get_physical_plan(deduplicated))) == 2
    ), "one of the rows, and one of the kept keys"
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "text", "lang") == [
        (None, "c", None),
        (2, "A", "z"),
        (2, "b", None),
        (4, "", None),
    ]


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_reference_sql(spark, season_dir):
    expected = run_sql(
        season_dir,
        queries.EXACT_DEDUP_SQL,
        documents=read_table(f"{season_dir}/documents.parquet"),
    )
    assert_same_rows(queries.exact_dedup(spark, season_dir), expected)
