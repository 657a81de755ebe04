"""Expected final scores and betting odds, estimated from both teams' historical possessions.

Each side's distribution pools the team's earlier possessions on that side (home or away) with those
that other teams on that side had against the same opponent. A pool is stored as a histogram of points
and duration, so its size is bounded regardless of how many games a team plays.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.functions.sides import SIDES
from courtflow.models.renewal import ModelledGame, probability_above
from courtflow.season import REGULATION_SECONDS
from courtflow.sources.scratch import materialize

MAX_POSSESSION_POINTS = 6

# The last bin is an overflow bin for possessions longer than a game.
_NUM_LENGTH_BINS = REGULATION_SECONDS + 2
_GAME_COLUMNS = ("game_id", "home_favored_by", "total_line")
_ODDS_COLUMNS = ("home_points", "away_points", "p_home_win", "p_cover", "p_over")


def predict_scores(
    finished_games: DataFrame, possessions: DataFrame, holdout_start: date
) -> DataFrame:
    """Predict scores and odds for games on or after ``holdout_start``, using possessions before that date.

    A pool with zero total duration falls back to the league's. If that also has zero duration, all odds are null.
    """
    counts = materialize(
        _count_possessions(possessions.filter(F.col("date") < holdout_start))
    )
    league_counts = (
        counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow().to_pylist()
    )

    def build_histogram(bin_counts: list[dict]) -> np.ndarray:
        weights = np.zeros((MAX_POSSESSION_POINTS + 1, _NUM_LENGTH_BINS))
        for entry in bin_counts:
            weights.flat[entry["cell"]] += entry["count"]
        return weights

    def compute_odds(game: dict, fallback: np.ndarray) -> list[float | None]:
        if not fallback[:, 1:].any():
            return [None] * len(_ODDS_COLUMNS)
        pools = (build_histogram(game[f"{side}_pool"]) for side in SIDES)
        model = ModelledGame(
            *(pool if pool[:, 1:].any() else fallback for pool in pools),
            REGULATION_SECONDS,
        )
        margins = model.distribution(-1)
        totals = model.distribution(1)
        lines = (
            (0, margins),
            (game["home_favored_by"], margins),
            (game["total_line"], totals),
        )
        return [
            *model.expected,
            *(probability_above(line, *distribution) for line, distribution in lines),
        ]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fallback = build_histogram(league_counts)
        for batch in filter(len, batches):
            predictions = (
                compute_odds(batch[i : i + 1].to_pylist()[0], fallback)
                for i in range(len(batch))
            )
            columns = [pa.array(column, pa.float64()) for column in zip(*predictions)]
            yield pa.record_batch(
                [*batch.select(_GAME_COLUMNS).columns, *columns],
                [*_GAME_COLUMNS, *_ODDS_COLUMNS],
            )

    games = _with_pooled_counts(
        finished_games.filter(F.col("date") >= holdout_start).select(
            *_GAME_COLUMNS, *SIDES
        ),
        counts,
    )
    schema = ", ".join(
        [
            "game_id bigint",
            *(f"{name} double" for name in (*_GAME_COLUMNS[1:], *_ODDS_COLUMNS)),
        ]
    )
    # Rows are small but compute-heavy, so set the partition count explicitly instead of sizing by bytes.
    num_partitions = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return games.repartition(num_partitions, "game_id").mapInArrow(
        predict_batches, schema
    )


def _count_possessions(possessions: DataFrame) -> DataFrame:
    points = F.col("possession_points")
    length = F.col("play_length")
    bin_index = points.cast("int") * _NUM_LENGTH_BINS + F.least(
        length, F.lit(_NUM_LENGTH_BINS - 1)
    ).cast("int")
    return (
        possessions.filter(
            F.col("poss_team").isNotNull()
            & (length >= 0)
            & points.between(0, MAX_POSSESSION_POINTS)
        )
        .groupBy(
            F.col("poss_team_home_away").alias("side"),
            "poss_team",
            "def_team",
            bin_index.alias("cell"),
        )
        .count()
    )


def _with_pooled_counts(games: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each side's pool: the team's and opponent's bin counts, minus double-counted head-to-head possessions."""
    empty_array = F.array().cast("array<struct<cell: int, count: bigint>>")
    for side, other_side in (SIDES, SIDES[::-1]):
        side_counts = counts.filter(F.col("side") == side).withColumnsRenamed(
            {"poss_team": side, "def_team": other_side}
        )
        pool_col = f"{side}_pool"
        games = games.withColumn(pool_col, empty_array)
        for keys, sign in (([side], 1), ([other_side], 1), ([side, other_side], -1)):
            bin_counts = (
                side_counts.groupBy(*keys, "cell")
                .agg((sign * F.sum("count")).alias("count"))
                .groupBy(*keys)
                .agg(F.collect_list(F.struct("cell", "count")).alias("cells"))
            )
            games = join_summary(games, bin_counts, keys, "left")
            games = games.withColumn(
                pool_col, F.concat(pool_col, F.coalesce("cells", empty_array))
            ).drop("cells")
    return games
