"""End-to-end CLI tests covering the steps of a daily run."""

import uuid

import pyarrow.parquet as pq
import pytest

from courtflow.cli import main
from courtflow.plans.catalog import QUERIES
from tests.support.compare import to_sorted_tuples
from tests.support.tables import (
    make_finished_game,
    make_landed_file,
    make_scoreboard_page,
    write_tables,
)


def make_cli_runner(spark, base_dir):
    """Return a function that runs a CLI command and reads back its output."""

    def run(*args):
        output_dir = base_dir / uuid.uuid4().hex
        main([*map(str, args), "--out", str(output_dir)], spark)
        return pq.read_table(output_dir)

    return run


def write_three_games(base_dir):
    """Write source tables with three scheduled games: one stored, one in the feed and one in a landing file."""
    return write_tables(
        base_dir / "data",
        scoreboards=[make_scoreboard_page(1, 2, 3)],
        plays=make_finished_game(1),
        feed_plays=make_finished_game(2),
        landing_files=[make_landed_file("pbp_3.arrow", make_finished_game(3))],
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert query_names == list(QUERIES)


@pytest.mark.usefixtures("side_by_side")
def test_backlog_pull_load_and_query(spark, tmp_path):
    run = make_cli_runner(spark.newSession(), tmp_path)
    data_dir = write_three_games(tmp_path)
    lists_args = ("--lists", tmp_path / "lists")
    landing_args = ("--landing", tmp_path / "landing")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    assert to_sorted_tuples(
        run("backlog", "--data", data_dir, *lists_args, "--run-date", "2024-03-07")
    ) == [(2,), (3,)]
    assert to_sorted_tuples(
        run("pull", "--data", data_dir, *lists_args, *landing_args), "game_id", "status"
    ) == [(2, "landed"), (3, "failed")]
    loaded_games = run(
        "load",
        *landing_args,
        "--play-log",
        f"{data_dir}/plays.parquet",
        *warehouse_args,
    )
    assert to_sorted_tuples(loaded_games, "game_id", "play_count") == [(2, 3)]
    assert to_sorted_tuples(
        run("import", "--data", data_dir, *warehouse_args), "game_id"
    ) == [(1,), (2,)]
    assert to_sorted_tuples(
        run(
            "backlog", "--data", data_dir, *lists_args, "--stored-in", warehouse_args[1]
        )
    ) == [(3,)]
    assert to_sorted_tuples(
        run(
            "sql",
            "SELECT sum(possession_points) AS points FROM possessions",
            *warehouse_args,
        )
    ) == [(10,)]
    assert to_sorted_tuples(
        run("game", 2, "--data", data_dir), "row_no", "play_id"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.usefixtures("side_by_side")
def test_snapshot_merge_compact_and_stream(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    data_dir = write_three_games(tmp_path)
    landing_args = ("--landing", f"{data_dir}/landing_files.parquet")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    snapshot = run(
        "snapshot",
        "--data",
        data_dir,
        *landing_args,
        "--lists",
        tmp_path / "lists",
        "--run-date",
        "2024-02-01",
    )
    assert to_sorted_tuples(snapshot) == [
        (game_id, "game_ids_2024-01-31.csv", 2) for game_id in (1, 2)
    ]
    assert to_sorted_tuples(
        run("merge", *landing_args, *warehouse_args), "game_id", "completed"
    ) == [(3, True)]
    assert len(run("compact", *warehouse_args)) == 4
    assert to_sorted_tuples(run("publish", *warehouse_args), "team", "games") == [
        ("Foxes", 1),
        ("Owls", 1),
    ]
    assert to_sorted_tuples(run("report", "team_dim", *warehouse_args)) == [("Owls", 0)]
    assert to_sorted_tuples(
        run(
            "query",
            "game_summary",
            "--data",
            data_dir,
            "--stored-in",
            warehouse_args[1],
        ),
        "game_id",
    ) == [(3,)]
    scores = run(
        "stream", "game-scores", "--data", data_dir, "--state", tmp_path / "state"
    )
    assert to_sorted_tuples(scores, "game_id", "finished") == [(1, True)]


@pytest.mark.usefixtures("side_by_side")
def test_reports_respect_run_date(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    data_args = ("--data", write_three_games(tmp_path))
    game_counts = (
        len(run("query", "master_game_ids", *data_args, "--run-date", day))
        for day in ("2024-01-10", "2024-01-11")
    )
    assert list(game_counts) == [0, 3]
    intervals = run(
        "backfill",
        *data_args,
        "--lists",
        tmp_path / "lists",
        "--run-date",
        "2024-01-12",
    )
    assert to_sorted_tuples(intervals, "game_id", "days") == [(2, 2), (3, 2)]
    run(
        "load-report",
        *data_args,
        "--reports",
        tmp_path / "reports",
        "--season",
        "2030-31",
        "--run-date",
        "2024-01-12",
    )
    assert (
        tmp_path / "reports" / "2030-31" / "2023-10-01_2024-01-12" / "backlog_reasons"
    ).is_dir()
