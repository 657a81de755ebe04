"""Reports persisted as tables. Each write overwrites the previous version."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.jobs.warehouse import Warehouse
from courtflow.operators import games, teams
from courtflow.operators.possessions import POINTS_COLUMN_BY_SIDE, game_summary
from courtflow.session import run_concurrently
from courtflow.sources import paths
from courtflow.sources.keyed_table import KeyedTable


def write_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write each report to a table of the same name under ``folder`` and return the persisted reports."""
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str, df: DataFrame) -> DataFrame:
        table = KeyedTable(
            spark, paths.join(folder, name), df.schema, key=(df.columns[0],)
        )
        table.overwrite(df)
        return table.read()

    return dict(
        zip(
            reports,
            run_concurrently(
                spark, *(partial(write_report, *report) for report in reports.items())
            ),
        )
    )


def publish_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the standard reports from the warehouse's plays and possessions and write them under ``reports``."""
    warehouse.refresh_possessions()
    possessions = warehouse.possessions.read()
    return write_reports(
        paths.join(warehouse.root, "reports"),
        game_results=warehouse.plays.summarize(games.results),
        game_summary=warehouse.possessions.summarize(game_summary),
        team_dim=teams.build_team_dimension(possessions),
        team_efficiency=teams.compute_efficiency(possessions),
    )


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest published version of a standard report."""
    return KeyedTable.open(
        warehouse.spark, paths.join(warehouse.root, "reports", name)
    ).read()


def build_team_summary(
    reports: dict[str, DataFrame], pulled_possessions: DataFrame
) -> DataFrame:
    """Combine the outputs of :func:`publish_reports` into one row per team, with its count of newly pulled games."""
    efficiency = reports["team_efficiency"]
    pulled_counts = (
        teams.compute_efficiency_sums(pulled_possessions)
        .groupBy("team")
        .agg(F.count("*").alias("pulled_games"))
    )
    sides = (
        F.struct(F.col(side).alias("team"), F.col(column).alias("points"))
        for side, column in POINTS_COLUMN_BY_SIDE.items()
    )
    game_points = reports["game_summary"].select(F.inline(F.array(*sides)))
    total_points = game_points.groupBy("team").agg(F.sum("points").alias("points_for"))
    home_games = reports["game_results"].withColumnRenamed("home", "team")
    home_margins = home_games.groupBy("team").agg(
        F.avg("home_margin").alias("mean_home_margin")
    )
    summary = efficiency
    for team_df in (reports["team_dim"], pulled_counts, total_points, home_margins):
        summary = summary.join(team_df, "team", "left")
    return summary.fillna(0, ["pulled_games"]).select(
        "team",
        "team_index",
        "games",
        "pulled_games",
        *efficiency.columns[2:],
        "points_for",
        "mean_home_margin"
    )
