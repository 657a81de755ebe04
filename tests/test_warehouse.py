"""Test the play table shared by all loaders and the reports built from it."""

from datetime import date

import pytest

from courtflow.jobs.daily import run_daily_pipeline
from courtflow.jobs.load import merge_files
from courtflow.jobs.reports import publish_reports
from courtflow.jobs.warehouse import Warehouse
from courtflow.plans.inputs import WarehousedData
from courtflow.plans.loading import daily_reports, shared_play_table
from courtflow.plans.teams import team_efficiency
from courtflow.season import SEASON_SCAN
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.tables import (
    append_rows,
    make_finished_game,
    make_df,
    make_invalid_game,
    make_landed_file,
    after_first_pull,
    make_scoreboard_page,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def merge(warehouse, *files):
    return to_sorted_tuples(
        merge_files(make_df(warehouse.spark, list(files), "landing_files"), warehouse),
        "game_id",
        "action",
    )


def run(warehouse, scheduled_game_ids, feed_plays):
    scoreboards_df = make_df(
        warehouse.spark, [make_scoreboard_page(*scheduled_game_ids)], "scoreboards"
    )
    return run_daily_pipeline(
        scoreboards_df,
        make_df(warehouse.spark, feed_plays, "feed_plays"),
        warehouse,
        SEASON_SCAN,
    )


def test_merge_skips_game_with_same_timestamp(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert merge(warehouse, make_landed_file("a", make_finished_game(1))) == [
        (1, "inserted")
    ]
    assert merge(warehouse, make_landed_file("b", make_finished_game(1)[:1])) == [
        (1, "skipped")
    ]
    assert len(to_sorted_tuples(warehouse.plays.read())) == 3


def test_backlog_and_merge_decisions_do_not_scan_stored_plays_or_possessions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path).import_plays(
        make_df(spark, make_finished_game(1) + make_finished_game(2)[:2])
    )
    warehouse.read_games()
    for table_name in ("current_plays", "possessions"):
        for part_file in (tmp_path / table_name).glob("*/*.parquet"):
            # Corrupt the file so that any attempt to read it fails.
            part_file.write_bytes(b"PAR1")
    assert merge(warehouse, make_landed_file("a", make_finished_game(1))) == [
        (1, "skipped")
    ]
    assert to_sorted_tuples(run(warehouse, [1, 2], make_finished_game(2))) == [
        (2, "completed", 2, 3, 2, None)
    ]


def test_same_day_rerun_uses_updated_schedule_and_feed(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert to_sorted_tuples(run(warehouse, [1], make_finished_game(1)[:2])) == [
        (1, "unfinished", 0, 2, 1, None)
    ]
    rerun_df = run(warehouse, [1, 2], make_finished_game(1) + make_finished_game(2))
    assert to_sorted_tuples(rerun_df) == [
        (1, "completed", 2, 3, 2, None),
        (2, "completed", 0, 3, 2, None),
    ]
    assert len(to_sorted_tuples(warehouse.plays.read())) == 6


def test_failed_landing_write_is_reported_with_error(spark, tmp_path):
    # Create a directory at the game's landing file path to make the write fail.
    (tmp_path / "runs" / "2024-03-07" / "landing" / "pbp_1.arrow" / "occupied").mkdir(
        parents=True
    )
    report = to_rows(run(Warehouse(spark, tmp_path), [1, 2], make_finished_game(1)))
    assert to_sorted_tuples(report, "game_id", "outcome", "plays_after") == [
        (1, "unfinished", 0),
        (2, "no_data", 0),
    ]
    assert "pbp_1.arrow" in to_sorted_tuples(report, "game_id", "error")[0][1]


def test_incremental_import_loads_new_log_files_and_preserves_merged_games(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", plays=make_finished_game(1)[:1] + make_finished_game(2)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    play_log_path = f"{data_dir}/plays.parquet"
    merge(
        warehouse,
        make_landed_file("a", make_finished_game(2)[:1]),
        make_landed_file("b", make_finished_game(3)),
    )
    warehouse.import_log(play_log_path)
    append_rows(
        data_dir,
        "plays",
        make_finished_game(1)[1:]
        + make_finished_game(3, pulled_at=after_first_pull(days=-1))[:1],
    )
    copies_df = warehouse.import_log(play_log_path).read_copies()
    assert to_sorted_tuples(copies_df, "game_id", "source", "play_count") == [
        (1, "log", 3),
        (2, "log", 3),
        (3, "file", 3),
    ]
    warehouse.import_log(play_log_path).import_plays(spark.read.parquet(play_log_path))
    assert (warehouse.plays.version, warehouse.log_files.version) == (3, 2)


def test_all_loaders_share_one_table(spark, tmp_path):
    later_pull_time = after_first_pull(days=30)
    data_dir = write_tables(
        tmp_path,
        plays=make_finished_game(1)
        + make_invalid_game(2)
        + make_finished_game(3, 9, pulled_at=later_pull_time)
        + make_invalid_game(5),
        landing_files=[
            make_landed_file(
                "a", make_finished_game(2, 7) + make_finished_game(3), later_pull_time
            ),
            make_landed_file(
                "b", make_finished_game(4)[:1], after_first_pull(days=400)
            ),
        ],
        scoreboards=[make_scoreboard_page(1, 2, 3, 4, 5, 6)],
        feed_plays=make_finished_game(1, 50) + make_finished_game(4, 11),
    )
    assert to_sorted_tuples(shared_play_table(spark, data_dir)) == [
        (1, "log", 3, 2, 3, 2, True),
        (2, "file", 3, 7, 3, 2, True),
        (3, "log", 3, 9, 3, 2, True),
        (4, "feed", 3, 11, 3, 2, True),
        (5, "log", 3, 2, 3, 0, False),
    ]


def test_reports_include_games_pulled_by_daily_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        plays=make_finished_game(1) + make_finished_game(2, 40, away="Hares")[:2],
        scoreboards=[make_scoreboard_page(1, 2, 3)],
        feed_plays=make_finished_game(2, 6, 1, away="Hares")
        + make_invalid_game(3, away="Moles", date=date(2024, 2, 1)),
    )
    summary_df = daily_reports(spark, data_dir, folder=str(tmp_path / "warehouse"))
    assert to_sorted_tuples(
        summary_df,
        "team",
        "team_index",
        "games",
        "pulled_games",
        "points_for",
        "mean_home_margin",
    ) == [
        ("Foxes", None, 1, 0, 3, None),
        ("Hares", None, 1, 1, 1, None),
        ("Owls", 0, 2, 1, 8, 1),
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    efficiency_df = team_efficiency(spark, WarehousedData(data_dir, warehouse))
    assert all("/warehouse/possessions/" in path for path in efficiency_df.inputFiles())
    assert to_sorted_tuples(efficiency_df) == to_sorted_tuples(
        publish_reports(warehouse)["team_efficiency"]
    )
    assert to_sorted_tuples(efficiency_df, "team", "off_points_per_possession") == [
        ("Foxes", 3),
        ("Hares", 1),
        ("Owls", 4),
    ]
