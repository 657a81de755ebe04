"""Basketball play-by-play loading and possession analytics. Run a command with --help for its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtflow.jobs import load
from courtflow.jobs.backlog import write_backlog, write_snapshot
from courtflow.jobs.pull import pull_games
from courtflow.jobs.reports import publish_reports, read_report
from courtflow.jobs.warehouse import Warehouse, describe_copies
from courtflow.plans.backlog import backlog_history, completed_games, season_load_report
from courtflow.plans.catalog import QUERIES, QUERIES_BY_SUBJECT
from courtflow.plans.inputs import WarehousedData
from courtflow.plans.loading import run_daily_load
from courtflow.plans.plays import game_drilldown
from courtflow.season import SEASON, SEASON_START, ScanRange
from courtflow.session import build_session
from courtflow.sources.landing import (
    read_landing,
    record_external_arrivals,
    stream_landing_folder,
)
from courtflow.sources.tables import read_table, table_path
from courtflow.streaming.games import (
    BacklogStream,
    PossessionStream,
    ScoreStream,
    TeamEfficiencyStream,
)
from courtflow.streaming.loads import LandingStream, LoadMonitorStream, RetryBurstStream

Options = argparse.Namespace

STREAMS = {
    "landed-files": LandingStream,
    "possessions": PossessionStream,
    "game-scores": ScoreStream,
    "backlog": BacklogStream,
    "team-efficiency": TeamEfficiencyStream,
    "load-monitor": LoadMonitorStream,
    "retry-bursts": RetryBurstStream,
}

_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query that the command 'list' shows",
    },
    "job": {"choices": STREAMS},
    "report": {
        "choices": ("game_results", "game_summary", "team_dim", "team_efficiency")
    },
    "game_id": {"type": int},
    "statement": {
        "help": "Spark SQL over current_plays, possessions, game_copies, game_states and quarantine"
    },
    "--data": {"required": True, "help": "folder of the source tables"},
    "--warehouse": {"required": True, "help": "working folder of the stored tables"},
    "--landing": {"required": True, "help": "landing folder of Feather files"},
    "--lists": {"required": True, "help": "folder of the id lists"},
    "--play-log": {"required": True, "help": "the append-only Parquet play table"},
    "--state": {
        "required": True,
        "help": "folder of this stream's tables and checkpoint",
    },
    "--stored-in": {
        "help": "warehouse whose plays and possessions to read, instead of the play log"
    },
    "--reports": {"required": True, "help": "folder of the stored load reports"},
    "--season": {"default": SEASON, "help": "as the teams' schedules name it"},
    "--first-run": {
        "type": date.fromisoformat,
        "help": "first run date to backfill; default the day after --start",
    },
    "--list-every": {
        "type": int,
        "default": 600,
        "help": "seconds between looks for files that no pull announced",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": SEASON_START,
        "help": "first day to scan",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day after the last one to scan; default today",
    },
    "--every": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending when caught up"
    },
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--local-cores": {"type": int, "help": "run on this machine with that many cores"},
}


def _build_scan_range(options: Options) -> ScanRange:
    return ScanRange(options.start, options.run_date or date.today())


def _resolve_data_source(spark: SparkSession, options: Options) -> str:
    return (
        WarehousedData(options.data, Warehouse(spark, options.stored_in))
        if options.stored_in
        else options.data
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query, passing the date range and season if it accepts them."""
    query = QUERIES[options.name]
    available_kwargs = {"scan": _build_scan_range(options), "season": options.season}
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    return query(spark, _resolve_data_source(spark, options), **kwargs)


def _game(spark: SparkSession, options: Options) -> DataFrame:
    """List one game's plays in clock order."""
    return game_drilldown(
        spark, _resolve_data_source(spark, options), options.game_id
    ).orderBy("row_no")


def _backlog(spark: SparkSession, options: Options) -> DataFrame:
    """Write the id list of the scheduled games that are not completed."""
    scoreboards = read_table(spark, options.data, "scoreboards")
    return write_backlog(
        scoreboards,
        completed_games(spark, _resolve_data_source(spark, options)),
        _build_scan_range(options),
        options.lists,
    )


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill a point-in-time backlog snapshot for each past run date."""
    return backlog_history(
        spark,
        options.data,
        _build_scan_range(options),
        options.first_run,
        options.lists,
    )


def _load_report(spark: SparkSession, options: Options) -> DataFrame:
    """Write a season's load reports and show what is still missing from each team's schedule."""
    return season_load_report(
        spark,
        _resolve_data_source(spark, options),
        [(options.season, _build_scan_range(options))],
        options.reports,
    )


def _snapshot(spark: SparkSession, options: Options) -> DataFrame:
    """Write the dated id list of the scheduled games that have no landed file."""
    scoreboards = read_table(spark, options.data, "scoreboards")
    return write_snapshot(
        scoreboards,
        read_landing(spark, options.landing),
        _build_scan_range(options),
        options.lists,
    )


def _pull(spark: SparkSession, options: Options) -> DataFrame:
    """Pull the games in the id list from the provider's feed into the landing folder."""
    return pull_games(
        read_table(spark, options.data, "feed_plays"), options.lists, options.landing
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Append the landed games to the play log and quarantine rejected files."""
    quarantine = Warehouse(spark, options.warehouse).quarantine
    return describe_copies(
        load.append_landed_games(spark, options.landing, options.play_log, quarantine)
    )


def _import(spark: SparkSession, options: Options) -> DataFrame:
    """Import new play log files into a warehouse and refresh possessions for the affected games."""
    return (
        Warehouse(spark, options.warehouse)
        .import_log(table_path(options.data, "plays"))
        .read_games()
    )


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the landed games into a warehouse and refresh their possessions."""
    return load.merge_and_refresh(
        read_landing(spark, options.landing), Warehouse(spark, options.warehouse)
    )


def _daily(spark: SparkSession, options: Options) -> DataFrame:
    """Run the daily pipeline: import, backlog, pull, load and possessions."""
    return run_daily_load(
        Warehouse(spark, options.warehouse), options.data, _build_scan_range(options)
    )


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Publish a warehouse's game and team reports and show team efficiency."""
    return publish_reports(Warehouse(spark, options.warehouse))["team_efficiency"]


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Show the latest published version of a warehouse report."""
    return read_report(Warehouse(spark, options.warehouse), options.report)


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Start or resume a streaming job over the source tables."""
    job_class = STREAMS[options.job]
    job_kwargs = (
        {"scan": _build_scan_range(options)} if job_class is BacklogStream else {}
    )
    job = job_class(spark, options.state, **job_kwargs)
    job.start(
        *job.open_sources(options.data, options.files_per_batch), every=options.every
    ).awaitTermination()
    return job.result()


def _watch(spark: SparkSession, options: Options) -> DataFrame:
    """Stream new and modified files from a landing folder into a warehouse."""
    job = LandingStream(spark, options.warehouse)
    files = stream_landing_folder(spark, options.landing, options.files_per_batch)
    streaming_query = job.start(files, every=options.every)
    while not streaming_query.awaitTermination(options.list_every):
        record_external_arrivals(spark, options.landing)
    return job.result()


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Query a warehouse's tables with SQL."""
    Warehouse(spark, options.warehouse).publish()
    return spark.sql(options.statement)


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Compact a warehouse's tables and list the superseded folders."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.refresh()
    superseded = []
    for table in warehouse.tables().values():
        table.compact()
        superseded += [(folder,) for folder in table.superseded_folders()]
    return spark.createDataFrame(superseded, "superseded_folder string")


_DATE_ARGS = ("--start", "--run-date")
_TRIGGER_ARGS = ("--every", "--files-per-batch")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], DataFrame], tuple[str, ...]]
] = {
    "query": (_query, ("name", "--data", "--stored-in", "--season", *_DATE_ARGS)),
    "game": (_game, ("game_id", "--data", "--stored-in")),
    "backlog": (_backlog, ("--data", "--lists", "--stored-in", *_DATE_ARGS)),
    "backfill": (_backfill, ("--data", "--lists", "--first-run", *_DATE_ARGS)),
    "load-report": (
        _load_report,
        ("--data", "--reports", "--stored-in", "--season", *_DATE_ARGS),
    ),
    "snapshot": (_snapshot, ("--data", "--landing", "--lists", *_DATE_ARGS)),
    "pull": (_pull, ("--data", "--lists", "--landing")),
    "load": (_load, ("--landing", "--play-log", "--warehouse")),
    "import": (_import, ("--data", "--warehouse")),
    "merge": (_merge, ("--landing", "--warehouse")),
    "daily": (_daily, ("--data", "--warehouse", *_DATE_ARGS)),
    "publish": (_publish, ("--warehouse",)),
    "report": (_report, ("report", "--warehouse")),
    "stream": (_stream, ("job", "--data", "--state", *_TRIGGER_ARGS, *_DATE_ARGS)),
    "watch": (_watch, ("--landing", "--warehouse", *_TRIGGER_ARGS)),
    "sql": (_sql, ("statement", "--warehouse")),
    "compact": (_compact, ("--warehouse",)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in (*arguments, "--out", "--local-cores"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        subparser.set_defaults(run=handler)
    return parser


def _print_queries() -> None:
    for subject, queries in QUERIES_BY_SUBJECT.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:<36}{query.__doc__.replace('``', '')}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_queries()
        return
    result = options.run(spark or build_session(options.local_cores), options)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=False)
