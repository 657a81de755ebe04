"""Player stats: box scores and rebounds from play text, shooting and assists from the provider's shot columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.algorithms.ordering import with_count_rank
from courtflow.functions.sides import acting_team, acting_team_or_null
from courtflow.functions.text import normalise_text
from courtflow.operators.plays import with_rebounds
from courtflow.operators.pulls import current_plays

SHOT_VALUES = {"two": 2, "three": 3, "free_throw": 1}

# One regex per stat, capturing the credited player from normalised play text. The first full match is used.
_PLAY_TEXT_PATTERNS = {
    "fouls": r"foul on (.+)\.",
    "shot": r"(.+?) (?:made|missed) .+",
    "rebounds": r"(.+) (?:offensive|defensive) rebound\.",
    "turnovers": r"(.+) turn ?over\.",
    "steals": r"(.+) steal\.",
    "blocks": r"(.+) block\.",
}
_BOX_SCORE_COUNTS = (
    "field_goal_attempts",
    "free_throw_attempts",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "fouls",
)


def _aggregate_season_totals(
    plays: DataFrame, player: str, **agg_exprs: Column
) -> DataFrame:
    """Aggregate per game first to reuse the existing partitioning, then sum per team and player."""
    return (
        plays.groupBy("game_id", "team", player)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("team", player)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
    )


def rank_rebounders(plays: DataFrame) -> DataFrame:
    """Rank the players within each team by total rebounds, excluding team rebounds."""
    player = F.col("player")
    labelled = with_rebounds(plays).withColumns(
        {"team": acting_team(), "player": F.col("rebounder")}
    )
    rebounds = current_plays(
        labelled, keep=(player != "") & (player != F.lower("team"))
    )
    totals = _aggregate_season_totals(
        rebounds,
        "player",
        offensive=F.sum("offensive_rebound"),
        defensive=F.sum("defensive_rebound"),
    )
    total = (F.col("offensive") + F.col("defensive")).alias("total")
    player_stats = totals.select(
        "team", "player", "offensive", "defensive", total, "games"
    )
    return with_count_rank(player_stats, "team", "total", "team_rank")


def compute_shooting_stats(plays: DataFrame) -> DataFrame:
    """Compute attempts, makes, points and effective field goal rate per shooter."""
    shot_type = (
        F.when(F.col("free_throw"), "free_throw")
        .when(F.col("three_pt"), "three")
        .otherwise("two")
    )
    is_shot = F.col("shooter").isNotNull() & F.col("shot_outcome").isin(
        "made", "missed"
    )
    labelled = plays.withColumns(
        {
            "team": acting_team(),
            "kind": shot_type,
            "made": F.col("shot_outcome") == "made",
        }
    )
    agg_exprs = {}
    for name in SHOT_VALUES:
        agg_exprs[f"{name}_attempts"] = F.count_if(F.col("kind") == name)
        agg_exprs[f"{name}_made"] = F.count_if((F.col("kind") == name) & F.col("made"))
    return _aggregate_season_totals(
        current_plays(labelled, keep=is_shot), "shooter", **agg_exprs
    ).withColumns(
        {
            "points": sum(
                F.col(f"{name}_made") * value for name, value in SHOT_VALUES.items()
            ),
            "effective_fg": F.try_divide(
                F.col("two_made") + 1.5 * F.col("three_made"),
                F.col("two_attempts") + F.col("three_attempts"),
            ),
        }
    )


def get_top_assist_pairs(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each team's top passer-scorer pairs by baskets. Spark also applies the limit before the shuffle."""
    is_assisted = (
        (F.col("shot_outcome") == "made")
        & F.col("shooter").isNotNull()
        & F.col("assist").isNotNull()
    )
    rank_window = Window.partitionBy("team").orderBy(
        F.desc("baskets"), F.desc("points"), "assist", "shooter"
    )
    return (
        current_plays(plays.withColumn("team", acting_team()), keep=is_assisted)
        .groupBy("team", "assist", "shooter")
        .agg(
            F.count("*").alias("baskets"),
            F.sum(F.when(F.col("three_pt"), 3).otherwise(2)).alias("points"),
        )
        .withColumn("pair_rank", F.row_number().over(rank_window))
        .filter(F.col("pair_rank") <= top_n)
        .select("team", "pair_rank", "assist", "shooter", "baskets", "points")
    )


def build_box_scores(plays: DataFrame) -> DataFrame:
    """Build one box score row per game and player named in the play text, excluding stats credited to the team."""
    text = F.col("text")
    player = F.col("credit.player")
    stat_type = F.col("credit.form")
    credits = (
        F.when(
            text.rlike(regex),
            F.struct(
                F.regexp_extract(text, regex, 1).alias("player"),
                F.lit(name).alias("form"),
            ),
        )
        for name, regex in (
            (name, rf"\A{pattern}\z") for name, pattern in _PLAY_TEXT_PATTERNS.items()
        )
    )
    shot = F.when(stat_type == "shot", F.substr(text, F.length(player) + 1))
    is_made = shot.startswith(" made ")
    is_free_throw = shot.contains("free throw")
    attempt_type = F.when(is_free_throw, "free_throw_attempts").when(
        ~is_free_throw, "field_goal_attempts"
    )
    parsed = (
        plays.withColumns(
            {
                "team": acting_team_or_null(),
                "text": normalise_text(F.col("description")),
            }
        )
        .withColumn("credit", F.coalesce(*credits))
        .withColumns(
            {
                "player": player,
                "counts_as": attempt_type.otherwise(stat_type),
                "points": F.when(
                    is_made,
                    F.when(is_free_throw, 1)
                    .when(shot.contains("three point"), 3)
                    .otherwise(2),
                ),
                "passer": F.when(
                    is_made, F.regexp_extract(text, r"\A.* assisted by (.+)\.\z", 1)
                ),
            }
        )
    )
    assist = F.struct(
        F.col("passer").alias("player"),
        F.lit("assists").alias("counts_as"),
        F.lit(0).alias("points"),
    )
    return (
        current_plays(
            parsed, keep=F.col("team").isNotNull() & F.col("player").isNotNull()
        )
        .select(
            "game_id",
            "team",
            F.inline(F.array(F.struct("player", "counts_as", "points"), assist)),
        )
        .filter(F.col("player") != "")
        .groupBy("game_id", "team", "player")
        .agg(
            F.zeroifnull(F.sum("points")).alias("points"),
            *(
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in _BOX_SCORE_COUNTS
            ),
        )
        .filter(F.col("player") != normalise_text(F.col("team")))
    )
