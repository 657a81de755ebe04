"""Team-level aggregates built from the possession view and from finished games.

The team key can be skewed, as a placeholder name may account for a large share of all games. Rows are
therefore pre-aggregated by game, where they are already co-located, before any shuffle by team, and no
window partition holds all of a team's games.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.algorithms.components import connected_components
from courtflow.algorithms.joins import join_summary
from courtflow.algorithms.ordering import longest_streak, with_global_index
from courtflow.functions.numeric import QUANTILES, flag, quantile_columns, sum_where
from courtflow.sources.scratch import materialize

BOX_SCORE_COUNTS = (
    "turnover",
    "steal",
    "shot_attempt",
    "made_shot",
    "three_point_shot",
    "free_throw_attempt",
    "free_throw_made",
    "block",
    "offensive_rebound",
    "defensive_rebound",
)

_TEAM_COLUMN_BY_ROLE = {"off": "poss_team", "def": "def_team"}

# A team's games on one day are processed in blocks, keyed by the game id without this many low bits.
_GAME_BLOCK_BITS = 16


def _unpivot_teams(label: str, **teams: str) -> Column:
    """Unpivot the given columns into rows, with each value in ``team`` and its keyword in the ``label`` column."""
    structs = (
        F.struct(F.col(column).alias("team"), F.lit(role).alias(label))
        for role, column in teams.items()
    )
    return F.inline(F.array(*structs))


def team_list(possessions: DataFrame) -> DataFrame:
    """List every team in the possession view with its home and away game counts, including away-only teams."""
    return (
        possessions.select("game_id", _unpivot_teams("side", home="home", away="away"))
        .distinct()
        .groupBy("team")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_games")
                for side in ("home", "away")
            )
        )
    )


def build_team_dimension(
    possessions: DataFrame, include_away: bool = False
) -> DataFrame:
    """Return the distinct home teams, or all teams, with a consecutive ``team_index`` ordered by name."""
    team_names = F.explode(F.array("home", "away")) if include_away else F.col("home")
    return with_global_index(
        possessions.select(team_names.alias("team")).distinct(), "team", "team_index"
    )


def build_team_box_scores(possessions: DataFrame) -> DataFrame:
    """Aggregate offensive totals by game and team."""
    return (
        possessions.filter(F.col("poss_team").isNotNull())
        .groupBy(
            "game_id",
            F.col("poss_team").alias("team"),
            F.col("def_team").alias("opponent"),
        )
        .agg(
            F.min("date").alias("date"),
            F.count("*").alias("possessions"),
            F.sum("possession_points").alias("points"),
            F.zeroifnull(F.sum("play_length")).alias("seconds"),
            *(F.sum(name).alias(name) for name in BOX_SCORE_COUNTS),
        )
    )


def compute_efficiency_sums(possessions: DataFrame) -> DataFrame:
    """Sum the efficiency measures by game and team. All are additive, so a game can be retracted from totals."""
    measures = {
        "possessions": F.count("*"),
        "points": F.sum("possession_points"),
        "timed": F.count("play_length"),
        "seconds": F.zeroifnull(F.sum("play_length")),
    }
    return (
        possessions.filter(F.col("poss_team").isNotNull())
        .groupBy("game_id", *_TEAM_COLUMN_BY_ROLE.values())
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .select("game_id", _unpivot_teams("role", **_TEAM_COLUMN_BY_ROLE), *measures)
        .groupBy("game_id", "team")
        .agg(
            F.lit(1).cast("bigint").alias("games"),
            *(
                sum_where(F.col("role") == role, F.col(name)).alias(f"{role}_{name}")
                for role in _TEAM_COLUMN_BY_ROLE
                for name in measures
            ),
        )
    )


def compute_efficiency_rates(totals: DataFrame) -> DataFrame:
    """Convert each team's totals of :func:`compute_efficiency_sums` to points and seconds per possession."""
    return totals.select(
        "team",
        "games",
        *(f"{role}_possessions" for role in _TEAM_COLUMN_BY_ROLE),
        *(
            F.try_divide(f"{role}_{numerator}", f"{role}_{denominator}").alias(
                f"{role}_{numerator}_per_possession"
            )
            for numerator, denominator in (
                ("points", "possessions"),
                ("seconds", "timed"),
            )
            for role in _TEAM_COLUMN_BY_ROLE
        ),
    )


def compute_efficiency(possessions: DataFrame) -> DataFrame:
    """Compute each team's possession count and points and seconds per possession, on offence and defence."""
    sums = compute_efficiency_sums(possessions).drop("game_id")
    totals = sums.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in sums.columns if name != "team")
    )
    return compute_efficiency_rates(totals)


def estimate_length_quantiles(possessions: DataFrame) -> DataFrame:
    """Estimate each team's possession length quantiles using mergeable sketches with a rank error of 0.1%."""
    estimates = F.percentile_approx("play_length", QUANTILES, accuracy=1000)
    return (
        possessions.dropna(subset=["poss_team", "play_length"])
        .groupBy(F.col("poss_team").alias("team"))
        .agg(F.count("*").alias("possessions"), *quantile_columns(estimates))
    )


def compute_four_factors(box_scores: DataFrame) -> DataFrame:
    """Compute each team's shooting, turnover, rebounding and free throw rates, on offence and defence.

    ``box_scores`` is the output of :func:`build_team_box_scores`.
    """

    def compute_rate(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(F.sum(numerator), F.sum(denominator))

    shots = F.col("shot_attempt")
    rebounds = F.col("offensive_rebound")
    return (
        box_scores.withColumnRenamed("team", "attacker")
        .select("*", _unpivot_teams("unit", offence="attacker", defence="opponent"))
        .groupBy("team", "unit")
        .agg(
            compute_rate(F.col("points") - F.col("free_throw_made"), 2 * shots).alias(
                "effective_fg"
            ),
            compute_rate(F.col("turnover"), F.col("possessions")).alias(
                "turnover_rate"
            ),
            compute_rate(rebounds, rebounds + F.col("defensive_rebound")).alias(
                "offensive_rebound_rate"
            ),
            compute_rate(F.col("free_throw_attempt"), shots).alias("free_throw_rate"),
        )
    )


def compute_rolling_efficiency(box_scores: DataFrame, days: int = 30) -> DataFrame:
    """Compute efficiency over the preceding ``days``, and rest days, for each row of :func:`build_team_box_scores`."""
    box_scores = materialize(box_scores.drop(*BOX_SCORE_COUNTS))
    team_window = Window.partitionBy("team").orderBy("day")

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(team_window.rangeBetween(-days, -1))

    rolling = (
        box_scores.groupBy("team", "date")
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in ("possessions", "points", "seconds")),
        )
        .withColumn("day", F.unix_date("date"))
        .select(
            "team",
            "date",
            F.zeroifnull(rolling_sum("games")).alias("recent_games"),
            (rolling_sum("points") / rolling_sum("possessions")).alias(
                "recent_points_per_possession"
            ),
            (rolling_sum("seconds") / rolling_sum("possessions")).alias(
                "recent_seconds_per_possession"
            ),
            (F.col("day") - F.lag("day").over(team_window)).alias("rest_days"),
        )
    )
    return join_summary(box_scores, rolling, ["team", "date"]).select(
        "game_id", "team", "opponent", *rolling.columns[1:]
    )


def to_team_games(finished_games: DataFrame) -> DataFrame:
    """Unpivot each finished game into one row per ``team``, with its ``opponent`` and its own ``margin``."""
    is_home = F.col("side") == "home"
    return finished_games.select(
        "*", _unpivot_teams("side", home="home", away="away")
    ).withColumns(
        {
            "opponent": F.when(is_home, F.col("away")).otherwise(F.col("home")),
            "margin": F.when(is_home, F.col("home_margin")).otherwise(
                -F.col("home_margin")
            ),
            "favored_by": F.when(is_home, F.col("home_favored_by")).otherwise(
                -F.col("home_favored_by")
            ),
            "points_for": F.when(is_home, F.col("home_score")).otherwise(
                F.col("away_score")
            ),
        }
    )


def compute_standings(finished_games: DataFrame) -> DataFrame:
    """Compute each team's win-loss record, points for and against, and longest winning streak."""
    margin = F.col("margin")
    measures = {
        "games": F.lit(1),
        "wins": flag(margin > 0),
        "losses": flag(margin < 0),
        "ties": flag(margin == 0),
        "points_for": F.col("points_for"),
        "points_against": F.col("points_for") - margin,
    }
    games = to_team_games(finished_games).withColumns(
        measures | {"block": F.shiftright("game_id", _GAME_BLOCK_BITS)}
    )
    standings = longest_streak(
        games, "team", ("date", "block", "game_id"), margin > 0, list(measures)
    )
    return standings.withColumnRenamed("streak", "longest_win_streak")


def compute_betting_records(finished_games: DataFrame) -> DataFrame:
    """Compute each team's record against the point spread and the total line, ignoring null lines."""
    edge = F.col("margin") - F.col("favored_by")
    total_points = F.col("home_score") + F.col("away_score")
    return (
        to_team_games(finished_games)
        .groupBy("team")
        .agg(
            F.count_if(edge > 0).alias("covers"),
            F.count_if(edge < 0).alias("fails"),
            F.count_if(edge == 0).alias("pushes"),
            F.avg(edge).alias("mean_edge"),
            F.count_if(total_points > F.col("total_line")).alias("overs"),
            F.count_if(total_points < F.col("total_line")).alias("unders"),
        )
    )


def find_team_components(finished_games: DataFrame) -> DataFrame:
    """Find each team's connected ``component`` in the matchup graph, with the component's team and game counts."""
    matchups = materialize(
        finished_games.groupBy("home", "away").agg(F.count("*").alias("games"))
    )
    home_game_counts = matchups.groupBy(F.col("home").alias("team")).agg(
        F.sum("games").alias("games")
    )
    team_components = connected_components(matchups, "home", "away").withColumnRenamed(
        "node", "team"
    )
    component_sizes = (
        team_components.join(home_game_counts, "team", "left")
        .groupBy("component")
        .agg(F.count("*").alias("teams"), F.sum("games").alias("games"))
    )
    return join_summary(team_components, component_sizes, "component").select(
        "team", "component", "teams", "games"
    )
