"""Model a game as a sequence of nine outcome types and compute their frequencies, durations and transitions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtflow.functions.numeric import QUANTILES, quantile_columns
from courtflow.functions.sides import acting_team_or_null
from courtflow.functions.text import OUTCOMES, outcome
from courtflow.operators.pulls import current_plays, with_text
from courtflow.sources.scratch import materialize_with_metrics

EVENT_COLUMNS = (
    "game_id",
    "play_id",
    "event_no",
    "date",
    "half",
    "team",
    "outcome",
    "elapsed",
)


def event_window() -> WindowSpec:
    """Return a per-game window in event order. The output of :func:`label_events` is already sorted this way."""
    return Window.partitionBy("game_id").orderBy("play_id")


def label_events(plays: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the current plays that have an outcome, with the seconds elapsed since the previous event.

    ``elapsed`` is null for a game's first event and after an out-of-order entry. ``extra_cols`` names
    additional play columns to keep.
    """
    labelled = with_text(plays).withColumns(
        {"outcome": outcome(F.col("text")), "team": acting_team_or_null()}
    )
    clock = F.col("secs_remaining_absolute")
    return (
        current_plays(labelled, keep=F.col("outcome").isNotNull())
        .withColumns(
            {
                "event_no": F.row_number().over(event_window()),
                "gap": F.lag(clock).over(event_window()) - clock,
            }
        )
        .withColumn("elapsed", F.when(F.col("gap") >= 0, F.col("gap")))
        .select(*EVENT_COLUMNS, *extra_cols)
    )


def compute_team_outcome_shares(events: DataFrame) -> DataFrame:
    """Compute each outcome's share of events per team and league-wide, including outcomes with a zero count."""
    team_counts, league_counts = materialize_with_metrics(
        events.filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)),
        **{name: F.zeroifnull(F.sum(name)) for name in OUTCOMES},
    )
    team_total = sum(F.col(name) for name in OUTCOMES)
    league_total = max(sum(league_counts.values()), 1)
    outcome_structs = (
        F.struct(
            F.lit(name).alias("outcome"),
            F.col(name).alias("events"),
            (F.col(name) / team_total).alias("share"),
            F.lit(league_counts[name] / league_total).alias("league_share"),
        )
        for name in OUTCOMES
    )
    return team_counts.select("team", F.inline(F.array(*outcome_structs)))


def summarize_durations(events: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of elapsed time per outcome.

    Exact percentiles store one count per distinct value, which is bounded here by the whole seconds in a game.
    """
    return (
        events.filter(F.col("elapsed").isNotNull())
        .groupBy("outcome")
        .agg(
            F.count("*").alias("events"),
            F.avg("elapsed").alias("mean_seconds"),
            F.stddev_samp("elapsed").alias("stddev_seconds"),
            *quantile_columns(F.percentile("elapsed", QUANTILES)),
        )
    )


def summarize_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean elapsed time of each outcome transition within a period."""
    transitions = events.select(
        F.lag("outcome").over(event_window()).alias("from_outcome"),
        F.col("outcome").alias("to_outcome"),
        F.coalesce(
            F.lag("team").over(event_window()) == F.col("team"), F.lit(False)
        ).alias("same_team"),
        (F.lag("half").over(event_window()) == F.col("half")).alias("same_half"),
        "elapsed",
    )
    count = F.count("*")
    return (
        transitions.filter("same_half")
        .groupBy("from_outcome", "to_outcome", "same_team")
        .agg(
            count.alias("transitions"),
            (count / F.sum(count).over(Window.partitionBy("from_outcome"))).alias(
                "probability"
            ),
            F.avg("elapsed").alias("mean_elapsed"),
        )
    )
