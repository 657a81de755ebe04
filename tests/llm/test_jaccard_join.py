"""Tests for the token-group matrix join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtflow.llm.jaccard_join import find_similar_pairs, cluster_near_duplicates
from courtflow.llm.kernels.arrays import delta_decode, delta_encode
from courtflow.llm.kernels.hashing import hash_partition_arrays
from courtflow.llm.kernels.splitting import shingle_sets
from courtflow.llm.queries import jaccard_components
from courtflow.llm.token_groups import Similarity
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, to_rows, to_sorted_tuples
from tests.support.tables import read_rows


def shingles(text, width=5):
    tokens = split_words(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def links(sets, threshold_percent):
    for left, right in combinations(range(len(sets)), 2):
        sizes = len(sets[left]), len(sets[right])
        if 100 * min(sizes) >= threshold_percent * max(sizes) and (
            overlap := len(sets[left] & sets[right])
        ):
            if 100 * overlap >= threshold_percent * (sum(sizes) - overlap):
                yield left, right


def brute_force_components(rows, similarity=Similarity()):
    sets = [shingles(text, similarity.width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in links(sets, similarity.percent):
        merged = components[left] | components[right]
        for index in merged:
            components[index] = merged
    for index, members in enumerate(components):
        representative = min(
            members,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        yield {
            "doc_id": rows[index][0],
            "n_shingles": len(sets[index]),
            "component_id": rows[representative][0],
            "component_size": len(members),
            "kept": index == representative,
        }


def make_near_duplicate_texts():
    """Build near duplicates around the threshold, a transitive chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text(120, 1)
    passage = generate_text(70, 2)
    chain_words = words(400, 3)
    near_duplicates = [
        replace_words(
            base, *rng.sample(range(120), rng.randint(1, 4)), tag=f"x{n % 40}"
        )
        for n in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    overlapping = [
        f"{passage} {generate_text(suffix_length, 100 + suffix_length)}"
        for suffix_length in range(1, 30)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *overlapping,
        *[base, base.upper()] * 20,
        *(generate_text(50, seed) for seed in range(10, 30)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(st.none() | st.text("abAÉ \n ", max_size=40), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.sampled_from([1, 3, 256, 10**7]))
def test_hash_partitioning_and_delta_encoding_round_trip(raw_values, num_partitions):
    values = np.array(raw_values, np.int64)
    partition_ids, order, offsets = hash_partition_arrays(
        values.view(np.uint64), num_partitions
    )
    decoded = delta_decode(delta_encode(values[order], offsets), offsets)
    actual = zip(
        np.repeat(partition_ids, np.diff(offsets)).tolist(),
        decoded.tolist(),
        strict=True,
    )
    assert sorted(actual) == sorted(
        (value % 2**64 % num_partitions, value) for value in raw_values
    )


@pytest.mark.usefixtures("side_by_side")
def test_clustering_handles_edge_cases_and_threshold_boundary(spark):
    # An overlap of 80 out of 100 shingles meets the threshold; 79 out of 100 does not.
    lengths = [(seed, count) for seed in range(20) for count in (104, 84 - seed % 2)]
    boundary_rows = [
        (200 + index, generate_text(count, 50 + seed))
        for index, (seed, count) in enumerate(lengths)
    ]
    rows = [
        *make_edge_case_rows(100),
        *boundary_rows,
        (1, "A\tb\nC"),
        (2, "a b c d"),
        (7, "A text without an id"),
    ]
    actual = to_rows(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows))).drop(
            "row_key"
        )
    )
    assert_same_rows(actual, list(brute_force_components(rows)))
    assert [
        size for _, size in to_sorted_tuples(actual, "doc_id", "component_size")[-4:]
    ] == [2, 2, 1, 1]


@pytest.mark.usefixtures("side_by_side")
def test_components_across_many_small_groups(wide_spark):
    rows = make_near_duplicate_texts()
    components_df = cluster_near_duplicates(documents(wide_spark, rows), group_size=3)
    assert_same_rows(components_df.drop("row_key"), list(brute_force_components(rows)))


@pytest.mark.usefixtures("side_by_side")
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_texts()
    similarity = Similarity(percent=75, width=4)
    sets = [shingles(text, similarity.width) for _, text in rows]
    actual = to_rows(
        find_similar_pairs(documents(spark, rows), similarity, group_size=4)
    )
    assert len(
        {frozenset((pair["doc_id"], pair["other_id"])) for pair in actual}
    ) == len(actual)
    for pair in actual:
        left, right = sets[pair["doc_id"]], sets[pair["other_id"]]
        assert pair["jaccard"] == len(left & right) / len(left | right)

    def to_distinct_set_pairs(pairs):
        return {
            frozenset((sets[left], sets[right]))
            for left, right in pairs
            if sets[left] != sets[right]
        }

    assert to_distinct_set_pairs(
        to_sorted_tuples(actual, "doc_id", "other_id")
    ) == to_distinct_set_pairs(links(sets, similarity.percent))


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_brute_force_on_full_table(spark, season_dir):
    rows = to_sorted_tuples(read_rows(season_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        jaccard_components(spark, season_dir), list(brute_force_components(rows))
    )
