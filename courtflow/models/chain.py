"""Expected points per outcome, modelling each team's offence as an absorbing Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import OUTCOME_POINTS, OUTCOMES
from courtflow.operators.outcomes import event_window

STATES = [name for name in OUTCOMES if name != "timeout"]


def compute_state_values(events: DataFrame) -> DataFrame:
    """Return the expected field goal points over the rest of the possession for each team and outcome.

    Spark aggregates the transitions into a fixed-size 8 by 9 count matrix per team.
    """
    num_columns = len(STATES) + 1

    def get_next(column_name: str) -> Column:
        return F.lead(column_name).over(event_window())

    same_possession = (get_next("half") == F.col("half")) & (
        get_next("team") == F.col("team")
    )
    cell_index = F.col("state") * num_columns + F.when(
        same_possession, get_next("state")
    ).otherwise(len(STATES))
    cell_indices = F.sequence(F.lit(0), F.lit(len(STATES) * num_columns - 1))
    transition_counts = (
        events.where(F.col("team").isNotNull() & F.col("outcome").isin(STATES))
        .withColumn(
            "state", (F.array_position(F.lit(STATES), F.col("outcome")) - 1).cast("int")
        )
        .select("team", cell_index.alias("cell"))
        .groupBy("team", "cell")
        .count()
        .groupBy("team")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias("seen")
        )
        .select(
            "team",
            F.transform(
                cell_indices, lambda index: F.zeroifnull(F.col("seen")[index])
            ).alias("counts"),
        )
    )
    outgoing_counts = F.slice("counts", F.col("state") * num_columns + 1, num_columns)
    return (
        transition_counts.withColumn("values", _solve_chains(F.col("counts")))
        .select(
            "team", "counts", F.posexplode("values").alias("state", "expected_points")
        )
        .select(
            "team",
            F.lit(STATES)[F.col("state")].alias("outcome"),
            F.aggregate(
                outgoing_counts,
                F.lit(0).cast("bigint"),
                lambda total, count: total + count,
            ).alias("events"),
            "expected_points",
        )
        .where(F.col("events") > 0)
    )


def _solve_chains(counts: Column) -> Column:
    """Solve for expected points per state from a flattened count matrix whose last column is the absorbing state."""
    num_states = len(STATES)
    rewards = np.array([[OUTCOME_POINTS[name]] for name in STATES], dtype=float)

    @F.pandas_udf("array<double>")
    def solve(flat_counts: pd.Series) -> pd.Series:
        count_matrices = np.stack(flat_counts).reshape(-1, num_states, num_states + 1)
        transition_probs = count_matrices[:, :, :num_states] / np.maximum(
            count_matrices.sum(axis=2, keepdims=True), 1
        )
        next_points = transition_probs @ rewards
        values = np.linalg.solve(np.eye(num_states) - transition_probs, next_points)
        # States that cannot reach a scoring state get exactly 0 rather than floating-point error.
        can_score = (
            np.linalg.matrix_power(
                np.eye(num_states) + (transition_probs > 0), num_states
            )
            @ next_points
            > 0
        )
        return pd.Series(list(np.where(can_score, values.clip(min=0), 0.0)[:, :, 0]))

    return solve(counts)
