"""Test that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pytest

from courtflow.sources import paths
from courtflow.streaming.games import (
    BacklogStream,
    PossessionStream,
    ScoreStream,
    TeamEfficiencyStream,
)
from courtflow.streaming.loads import LandingStream, LoadMonitorStream, RetryBurstStream
from tests.support.brute_force import flatten_plays, judge_file, load_landed_games
from tests.support.compare import (
    assert_same_rows,
    run_sql_definition,
    run_in_parallel,
    to_sorted_tuples,
)
from tests.support.odd_season import generate_edge_case_season
from tests.support.stops import stopped_while_writing
from tests.support.tables import (
    append_rows,
    make_finished_game,
    make_df,
    make_invalid_game,
    after_first_pull,
    make_scoreboard_page,
    make_play,
    write_tables,
)

# Maps each job name to its class and a getter for the last table written in a micro-batch.
JOBS = {
    "stream_backlog": (BacklogStream, lambda job: job.backlog),
    "stream_team_efficiency": (TeamEfficiencyStream, lambda job: job.teams),
    "stream_possessions": (PossessionStream, lambda job: job.possessions),
    "stream_landed_files": (LandingStream, lambda job: job.warehouse.plays),
    "stream_load_monitor": (LoadMonitorStream, lambda job: job.hours),
    "stream_game_scores": (ScoreStream, lambda job: job.scores),
    "stream_retry_bursts": (RetryBurstStream, lambda job: job.bursts),
}


@pytest.fixture(scope="module")
def season():
    return generate_edge_case_season(seed=2)


@pytest.fixture(scope="module")
def scattered_dir(season, tmp_path_factory):
    """Write the edge-case season with rows split round-robin across three files per table."""
    data_dir = write_tables(tmp_path_factory.mktemp("scattered"))
    for table_name in ("plays", "scoreboards", "landing_files"):
        for file_index in range(3):
            append_rows(data_dir, table_name, season[table_name][file_index::3])
    return data_dir


@pytest.fixture(scope="module")
def restarted(spark, scattered_dir, tmp_path_factory):
    """Run each job for three micro-batches. The second is interrupted in its last write, replayed, then compacted."""
    state_root = tmp_path_factory.mktemp("streams")

    def run_with_restart(name):
        job_class, get_last_table = JOBS[name]
        job = job_class(spark, state_root / name)
        with stopped_while_writing(get_last_table(job), version=2):
            job.catch_up(scattered_dir, files_per_batch=1)
        job = job_class(spark, state_root / name)
        job.compact_every = 2
        job.catch_up(scattered_dir, files_per_batch=1)
        assert (
            get_last_table(job).version,
            len(get_last_table(job).superseded_folders()),
        ) == (3, 2)
        return job

    futures = run_in_parallel(run_with_restart, [(name,) for name in JOBS])
    return lambda name: futures[(name,)].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_landed_files"]
)
def test_restarted_stream_matches_sql_definition(restarted, scattered_dir, name):
    assert_same_rows(restarted(name).result(), run_sql_definition(scattered_dir, name))


def test_restarted_landing_stream_loads_and_quarantines_exactly_once(restarted, season):
    warehouse = restarted("stream_landed_files").warehouse
    files = season["landing_files"]
    assert_same_rows(
        warehouse.plays.read().drop("source"), flatten_plays(load_landed_games(files))
    )
    rejected_files = [
        validation_result
        for validation_result, plays in map(judge_file, files)
        if not plays
    ]
    assert to_sorted_tuples(
        warehouse.quarantine.read(), "file_name", "status"
    ) == to_sorted_tuples(rejected_files, "file_name", "status")


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="plays.parquet"):
        ScoreStream(spark).catch_up(str(tmp_path))


@pytest.mark.parametrize("kind", ["full", "fold1"])
def test_file_system_calls_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    calls, original_resolve = [], paths.resolve
    monkeypatch.setattr(
        paths, "resolve", lambda *args: calls.append(args) or original_resolve(*args)
    )

    def count_calls_after(num_batches):
        job = ScoreStream(spark, tmp_path / str(num_batches))
        dir_names = [
            *(f"{version:010d}-change-old" for version in range(1, num_batches + 1)),
            f"{num_batches:010d}-{kind}-old",
        ]
        for version_dir in (
            Path(table.path, dir_name) for table in job.tables for dir_name in dir_names
        ):
            version_dir.mkdir(parents=True)
            (version_dir / paths.SUCCESS_MARKER).touch()
        calls.clear()
        job._on_batch(job.prepare(make_df(spark, make_finished_game(1))), num_batches)
        return len(calls)

    assert count_calls_after(500) == count_calls_after(3)


def make_stream_runner(job_class, spark, base_dir):
    """Return a function that appends rows to the source tables, resumes the job and returns its result."""
    data_dir = write_tables(base_dir / "data")

    def append_and_run(**tables):
        for table_name, rows in tables.items():
            append_rows(data_dir, table_name, rows)
        return job_class(spark, base_dir / "state").catch_up(data_dir)

    return append_and_run


@pytest.mark.usefixtures("side_by_side")
def test_completed_game_returns_to_backlog_when_later_pull_is_truncated(
    spark, tmp_path
):
    append_and_run = make_stream_runner(BacklogStream, spark, tmp_path)
    assert to_sorted_tuples(append_and_run(plays=make_finished_game(1))) == []
    assert to_sorted_tuples(
        append_and_run(scoreboards=[make_scoreboard_page(1, 2)]), "game_id"
    ) == [(2,)]
    truncated_pull = make_finished_game(1, pulled_at=after_first_pull(days=30))[:1]
    assert to_sorted_tuples(append_and_run(plays=truncated_pull), "game_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.usefixtures("side_by_side")
def test_team_is_removed_when_its_only_game_becomes_invalid(spark, tmp_path):
    append_and_run = make_stream_runner(TeamEfficiencyStream, spark, tmp_path)
    plays = make_finished_game(1) + make_finished_game(2, away="Hares")
    before_df = append_and_run(plays=plays)
    assert to_sorted_tuples(before_df, "team", "games") == [
        ("Foxes", 1),
        ("Hares", 1),
        ("Owls", 2),
    ]
    after_df = append_and_run(
        plays=make_invalid_game(2, away="Hares", pulled_at=after_first_pull(days=30))
    )
    assert to_sorted_tuples(after_df, "team", "games", "off_points_per_possession") == [
        ("Foxes", 1, 3.0),
        ("Owls", 1, 2.0),
    ]


@pytest.mark.usefixtures("side_by_side")
def test_late_arriving_pull_merges_two_bursts(spark, tmp_path):
    append_and_run = make_stream_runner(RetryBurstStream, spark, tmp_path)

    def make_pulls(*minute_offsets):
        return [
            make_play(1, pulled_at=after_first_pull(minutes=offset))
            for offset in minute_offsets
        ]

    separate_bursts_df = append_and_run(plays=make_pulls(0, 29, 59, 61, 200))
    assert to_sorted_tuples(separate_bursts_df, "first_pull", "pulls") == [
        (after_first_pull(minutes=0), 2),
        (after_first_pull(minutes=59), 2),
    ]
    merged_bursts_df = append_and_run(plays=make_pulls(40, 29))
    assert to_sorted_tuples(merged_bursts_df) == [
        (1, after_first_pull(minutes=0), after_first_pull(minutes=61), 5)
    ]
