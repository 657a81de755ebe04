"""Data quality checks for the play log: completeness, duplicates, revisions and validity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.algorithms.ordering import with_previous_value
from courtflow.functions.events import points_from_text
from courtflow.functions.numeric import floor_time, sum_where
from courtflow.functions.sides import SIDES
from courtflow.operators.pulls import current_plays
from courtflow.sources.scratch import materialize

# Columns compared to detect whether a play changed between pulls.
REVISED_COLUMNS = (
    "description",
    "action_team",
    "secs_remaining",
    "home_score",
    "away_score",
)

# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
_SKETCH_BITS = 14


def profile_columns(plays: DataFrame) -> DataFrame:
    """Count non-null rows, null rows and games with a non-null value for each column of the raw log."""
    non_null_counts = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), F.count(name).alias("filled"))
            for name in plays.columns
        )
    )
    per_game = plays.groupBy("game_id").agg(
        F.count("*").alias("rows"), non_null_counts.alias("columns")
    )
    # Add zero counts for every column so that an empty log is still profiled.
    zero_counts = plays.limit(0).agg(
        F.count("*").alias("rows"), non_null_counts.alias("columns")
    )
    return (
        per_game.drop("game_id")
        .unionByName(zero_counts)
        .select("rows", F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("non_null_rows"),
            F.sum(F.col("rows") - F.col("filled")).alias("null_rows"),
            F.count_if(F.col("filled") > 0).alias("games"),
        )
    )


def count_repeated_loads(plays: DataFrame) -> DataFrame:
    """Count each game's current, stale and duplicate rows."""
    pulls = plays.groupBy("game_id", "pulled_at").agg(
        F.count("*").alias("rows"), F.count_distinct("play_id").alias("plays")
    )
    current_count = F.max_by("plays", "pulled_at")
    return pulls.groupBy("game_id").agg(
        F.sum("rows").alias("stored_rows"),
        F.count("*").alias("pulls"),
        F.min("pulled_at").alias("first_pull"),
        F.max("pulled_at").alias("last_pull"),
        current_count.alias("current_rows"),
        (F.sum("plays") - current_count).alias("stale_rows"),
        (F.sum("rows") - F.sum("plays")).alias("repeated_rows"),
    )


def diff_pulls(plays: DataFrame) -> DataFrame:
    """Count the plays added, removed, changed and unchanged between consecutive pulls of a game.

    Rows are deduplicated first and then keyed by pull, so a game with many pulls does not cause skew.
    """
    time_bucket = floor_time(F.col("pulled_at"), 10)
    pull_pairs = materialize(
        with_previous_value(
            plays, "game_id", "pulled_at", time_bucket, "previous_pulled_at"
        )
    )
    pair_keys = ["game_id", "pulled_at", "previous_pulled_at"]
    # A pull appears in at most two pairs: as the new version in one, and as the old version in the next.
    pair_versions = pull_pairs.withColumn(
        "version", F.explode(F.array("pulled_at", "previous_pulled_at"))
    )
    is_new = F.col("version") == F.col("pulled_at")
    content = F.struct(*REVISED_COLUMNS)
    old, new = F.col("old"), F.col("new")
    return (
        plays.select(
            "game_id", F.col("pulled_at").alias("version"), "play_id", *REVISED_COLUMNS
        )
        .distinct()
        .join(pair_versions, ["game_id", "version"])
        .groupBy(*pair_keys, "play_id")
        .agg(
            F.any_value(F.when(is_new, content), True).alias("new"),
            F.any_value(F.when(~is_new, content), True).alias("old"),
        )
        .groupBy(*pair_keys)
        .agg(
            F.count_if(old.isNull()).alias("added"),
            F.count_if(new.isNull()).alias("removed"),
            F.count_if(old != new).alias("changed"),
            F.count_if(old == new).alias("unchanged"),
        )
    )


def find_rule_violations(plays: DataFrame) -> DataFrame:
    """Return one row per current play and violated ``rule``. Valid plays produce no rows."""
    play_window = Window.partitionBy("game_id").orderBy("play_id")

    def previous_value(name: str) -> Column:
        return F.lag(name).over(play_window)

    def has_decreased(name: str) -> Column:
        return F.col(name) < previous_value(name)

    def has_changed(name: str) -> Column:
        return F.col(name) != previous_value(name)

    rules = {
        "no_text": F.col("no_text"),
        "null_score": F.col("home_score").isNull() | F.col("away_score").isNull(),
        "bad_side": ~F.col("action_team").isin(*SIDES),
        "score_fell": has_decreased("home_score") | has_decreased("away_score"),
        "clock_rose": ~has_changed("half")
        & (F.col("secs_remaining") > previous_value("secs_remaining")),
        "id_gap": F.col("play_id") != F.lag("play_id", default=0).over(play_window) + 1,
        "header_changed": has_changed("date")
        | has_changed("home")
        | has_changed("away"),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        current_plays(
            plays.withColumn("no_text", F.coalesce("description", F.lit("")) == "")
        )
        .select("game_id", "play_id", violations.alias("rules"))
        .select("game_id", "play_id", F.explode("rules").alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def check_text_scores(parsed_plays: DataFrame) -> DataFrame:
    """Compare the points parsed from each game's play descriptions with its stored scores."""
    is_away = F.col("action_team").eqNullSafe("away")
    home_matches, away_matches = (
        F.col(f"{side}_text_points").eqNullSafe(F.col(f"{side}_score"))
        for side in SIDES
    )
    return (
        parsed_plays.groupBy("game_id")
        .agg(
            sum_where(~is_away, points_from_text()).alias("home_text_points"),
            sum_where(is_away, points_from_text()).alias("away_text_points"),
            F.max("home_score").alias("home_score"),
            F.max("away_score").alias("away_score"),
        )
        .withColumn("agrees", home_matches & away_matches)
    )


def estimate_distinct_counts(plays: DataFrame) -> DataFrame:
    """Estimate distinct games, teams and shooters per month and overall (``all``) in a single scan."""

    def build_sketch(column: Column) -> Column:
        return F.hll_sketch_agg(column, _SKETCH_BITS)

    # Hash strings first, because HLL sketches ignore empty strings.
    has_shooter = F.col("shot_team").isNotNull() & F.col("shooter").isNotNull()
    sketches = {
        "games": build_sketch(F.col("game_id")),
        "teams": F.hll_union(
            build_sketch(F.xxhash64("home")), build_sketch(F.xxhash64("away"))
        ),
        "shooters": build_sketch(
            F.when(has_shooter, F.xxhash64("shot_team", "shooter"))
        ),
    }
    aggregates = [
        F.count("*").alias("stored_rows"),
        *(sketch.alias(name) for name, sketch in sketches.items()),
    ]
    monthly_sketches = (
        plays.groupBy(F.trunc("date", "month").alias("month"))
        .agg(*aggregates)
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .drop("month")
    )
    # Add empty sketches so that an empty log still produces an overall row.
    empty_sketches = plays.limit(0).agg(*aggregates, F.lit("all").alias("period"))
    return (
        monthly_sketches.unionByName(empty_sketches)
        .groupBy("period")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketches
            ),
        )
    )


def find_skewed_games(plays: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the games that account for at least ``min_share`` of the log's rows.

    Counts are exact: each task shuffles only one partial count per game, so a sketch would save nothing.
    """
    row_counts = plays.groupBy("game_id").agg(F.count("*").alias("estimated_rows"))
    return row_counts.filter(
        F.col("estimated_rows") >= plays.select(F.count("*") * min_share).scalar()
    )
