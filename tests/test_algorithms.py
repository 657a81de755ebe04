"""Test the distributed algorithms against local reference computations."""

import math
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtflow.algorithms.components import connected_components
from courtflow.algorithms.distributions import histogram, kernel_density
from courtflow.algorithms.joins import join_summary
from courtflow.algorithms.ordering import (
    with_previous_value,
    longest_streak,
    with_count_rank,
    with_global_index,
)
from courtflow.algorithms.ridge import solve_ridge
from tests.support import brute_force
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000).withColumn(
        "team", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 997)
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("team").count(), "team")
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_global_index_uses_code_point_order_across_partitions(wide_spark):
    names = [
        "",
        "Z",
        "a",
        "é",
        "Ａ",
        "\U0001f3c0",
        *(f"team {number}" for number in range(200)),
    ]
    indexed_df = with_global_index(
        wide_spark.createDataFrame([(name,) for name in names], "name string"),
        "name",
        "index",
    )
    assert to_sorted_tuples(indexed_df) == [
        (name, index) for index, name in enumerate(sorted(names))
    ]


def test_equal_counts_share_a_rank(wide_spark):
    df = wide_spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 1), ("a", 9), ("b", 1)], "team string, total bigint"
    )
    ranked_df = with_count_rank(df, "team", "total", "rank")
    assert to_sorted_tuples(ranked_df) == [
        ("a", 1, 4),
        ("a", 5, 2),
        ("a", 5, 2),
        ("a", 9, 1),
        ("b", 1, 1),
    ]


def test_previous_value_crosses_chunk_boundaries(wide_spark):
    values = [1, 2, 2, 9, 10, 35, 70, 71]
    df = wide_spark.createDataFrame(
        [("a", value) for value in values] + [("b", 5)], "key string, value int"
    )
    pairs_df = with_previous_value(
        df, "key", "value", F.floor(F.col("value") / 10), "before"
    )
    assert to_sorted_tuples(pairs_df, "before", "value") == list(
        pairwise(sorted(set(values)))
    )


def test_longest_streak_spans_all_ordering_levels(wide_spark):
    rng = Random(3)
    outcomes_by_rate = {
        rate: [rng.random() < rate for _ in range(150)]
        for rate in (0.0, 0.3, 0.6, 0.9, 0.97, 1.0)
    }
    rows = [
        (rate, n // 20, n // 3, n, won)
        for rate, outcomes in outcomes_by_rate.items()
        for n, won in enumerate(outcomes)
    ]
    games_df = wide_spark.createDataFrame(
        rows, "rate double, day int, block int, game int, won boolean"
    )
    streaks_df = longest_streak(
        games_df, "rate", ("day", "block", "game"), F.col("won")
    )
    assert dict(to_sorted_tuples(streaks_df)) == {
        rate: max(sum(run) for _, run in groupby(outcomes))
        for rate, outcomes in outcomes_by_rate.items()
    }


def test_connected_components_on_long_chain_star_and_pair(wide_spark):
    chain = Random(4).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 40)),
        (2, 1),
        (1, 2),
        (1, 1),
    ]
    components_df = connected_components(
        wide_spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys([50, *range(10, 40)], 10)
        | {1: 1, 2: 1}
    )
    assert dict(to_sorted_tuples(components_df)) == expected


def test_ridge_handles_skew_disconnected_groups_and_self_matchup(wide_spark):
    rng = Random(5)
    matchups = (
        [("hot", "rival")] * 3000
        + [("hot", team) for team in "abcd"]
        + [("x", "y"), ("z", "z"), ("a", "b")]
    )
    rows = [(team, opponent, rng.gauss(3, 10)) for team, opponent in matchups]
    terms = [(F.lit("base"), 1), (F.col("one"), 1), (F.col("other"), -1)]
    observations_df = wide_spark.createDataFrame(
        rows, "one string, other string, target double"
    )
    solution_df = solve_ridge(
        observations_df, F.col("target"), terms, penalty=5.0, unpenalised=["base"]
    )
    reference_input = [
        (target, [("base", 1), (team, 1), (opponent, -1)])
        for team, opponent, target in rows
    ]
    assert dict(to_sorted_tuples(solution_df)) == pytest.approx(
        dict(brute_force.ridge(reference_input, free=("base",))), abs=1e-6
    )


def test_ridge_handles_long_columns_split_into_chunks(wide_spark):
    rng = Random(7)
    rows = [("hub", f"team {number}", rng.gauss(3, 10)) for number in range(40)] + [
        ("team 1", "team 2", -4.0)
    ]
    terms = [(F.lit("base"), 1), (F.col("one"), 1), (F.col("other"), -1)]
    observations_df = wide_spark.createDataFrame(
        rows, "one string, other string, target double"
    )
    solution_df = solve_ridge(
        observations_df,
        F.col("target"),
        terms,
        penalty=5.0,
        unpenalised=["base"],
        part_entries=3,
    )
    reference_input = [
        (target, [("base", 1), (team, 1), (opponent, -1)])
        for team, opponent, target in rows
    ]
    assert dict(to_sorted_tuples(solution_df)) == pytest.approx(
        dict(brute_force.ridge(reference_input, free=("base",))), abs=1e-6
    )


def test_ridge_raises_when_not_converged(wide_spark):
    observations_df = wide_spark.createDataFrame(
        [("a", 1.0)], "team string, target double"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        solve_ridge(
            observations_df,
            F.col("target"),
            [(F.col("team"), 1)],
            penalty=5.0,
            max_steps=1,
        )


def sample(spark, values):
    return spark.createDataFrame([(value,) for value in values], "score double")


def test_histogram_assigns_inner_edge_values_to_upper_bin(wide_spark):
    histogram_df = histogram(
        sample(wide_spark, [None, *map(float, range(31))]), "score", bins=10
    )
    assert to_sorted_tuples(histogram_df, "bin", "bin_start", "count") == [
        (n, 3.0 * n, 3 + (n == 9)) for n in range(10)
    ]


def test_zero_variance_sample_returns_one_row_with_null_density(wide_spark):
    scores_df = sample(wide_spark, [70.0, 70.0, None])
    assert to_sorted_tuples(histogram(scores_df, "score", bins=10)) == [
        (0, 70.0, 70.0, 2, None)
    ]
    assert to_sorted_tuples(kernel_density(scores_df, "score")) == [(0, 70.0, None)]


def test_kernel_density_matches_normal_pdf_and_integrates_to_one(wide_spark):
    values = np.random.default_rng(6).normal(size=1000).tolist()
    x, density = np.array(
        to_sorted_tuples(
            kernel_density(sample(wide_spark, values), "score"), "x", "density"
        )
    ).T
    assert np.sum(density) * (x[1] - x[0]) == pytest.approx(1, abs=0.01)
    assert np.abs(density - np.exp(-x * x / 2) / math.sqrt(2 * math.pi)).max() < 0.05
