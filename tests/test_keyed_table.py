"""Test that KeyedTable replaces all rows for a key atomically and idempotently."""

from pathlib import Path

import pytest

from courtflow.sources.keyed_table import KeyedTable
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_physical_plan
from tests.support.stops import stopped_while_writing

SCHEMA = "game_id bigint, note string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, tmp_path / "table", SCHEMA)
    keyed_table.overwrite(rows((1, "a"), (1, "b"), (2, "c"), (3, None)))
    return keyed_table


def test_unwritten_table_is_empty(spark, tmp_path):
    empty_table = KeyedTable(spark, tmp_path / "nothing", SCHEMA)
    assert (
        empty_table.version,
        empty_table.read().columns,
        to_sorted_tuples(empty_table.read()),
    ) == (0, ["game_id", "note"], [])


def test_latest_write_replaces_all_rows_for_key(table, rows):
    original_df = table.read()
    table.replace(rows((1, "d"), (4, "e")), clear=rows((1, None), (2, None)))
    table.replace(rows((4, "f"), (4, "f")))
    assert to_sorted_tuples(table.read()) == [(1, "d"), (3, None), (4, "f"), (4, "f")]
    assert to_sorted_tuples(table.read(as_of=2)) == [(1, "d"), (3, None), (4, "e")]
    assert len(to_sorted_tuples(original_df)) == 4
    keys_df, changed_df = table.changes_since(1)
    assert (to_sorted_tuples(keys_df), to_sorted_tuples(changed_df)) == (
        [(1,), (2,), (4,)],
        [(1, "d"), (4, "f"), (4, "f")],
    )
    assert table.changes_since(0) is None


def test_summarize_aggregates_only_current_rows(table, rows):
    table.replace(rows((2, "d"), (2, "e"), (2, "f")), clear=rows((3, None)))
    assert to_sorted_tuples(
        table.summarize(lambda df: df.groupBy("game_id").count())
    ) == [(1, 2), (2, 3)]


def test_replace_is_idempotent_per_version(table, rows):
    table.replace(rows((1, "first")), version=5)
    table.replace(rows((1, "replayed")), version=5)
    assert to_sorted_tuples(table.lookup(rows((1, None)))) == [(1, "first")]


def test_read_ignores_partially_written_version(table, rows):
    with stopped_while_writing(table, version=2):
        table.replace(rows((1, "lost")))
    assert (table.version, len(to_sorted_tuples(table.read()))) == (1, 4)
    table.replace(rows((1, "kept")))
    assert to_sorted_tuples(table.read()) == [(1, "kept"), (2, "c"), (3, None)]


def test_compaction_preserves_rows_version_and_changes(table, rows):
    table.replace(rows((1, "d")), clear=rows((2, None)))
    table.compact()
    assert (table.version, to_sorted_tuples(table.read())) == (2, [(1, "d"), (3, None)])
    assert "Join" not in get_physical_plan(table.read())
    assert len(table.superseded_folders()) == 2
    assert to_sorted_tuples(table.changes_since(1).keys) == [(1,), (2,)]


@pytest.fixture
def large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path / "large", SCHEMA)
    keyed_table.overwrite(make_games_df(spark, 0, 5000))
    return keyed_table


def make_games_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS game_id", "sha2(string(id), 256) AS note"
    )


def list_version_folders(table):
    return [
        folder.name.lstrip("0").rpartition("-")[0]
        for folder in sorted(Path(table.path).iterdir())
    ]


def test_minor_compaction_preserves_base_snapshot_deletes_and_changes(
    large_table, rows
):
    large_table.replace(rows((1, "a"), (2, "b")), clear=rows((0, None)))
    large_table.replace(rows((2, "c"), (2, "d")))
    with stopped_while_writing(large_table, version=3):
        large_table.fold()
    large_table.fold()
    assert to_sorted_tuples(large_table.read(as_of=2).filter("game_id < 3")) == [
        (1, "a"),
        (2, "b"),
    ]
    large_table.expire()
    # One of the "3-fold2" folders is partial output from the failed write.
    assert (large_table.version, list_version_folders(large_table)) == (
        3,
        ["1-full", "3-fold2", "3-fold2"],
    )
    result_df = large_table.lookup(rows((0, None), (1, None), (2, None)))
    scans = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "PushedFilters" in line
    ]
    assert len(scans) > 1 and all(
        "LessThanOrEqual(game_id,2)" in scan for scan in scans
    )
    assert to_sorted_tuples(result_df) == [(1, "a"), (2, "c"), (2, "d")]
    assert to_sorted_tuples(large_table.changes_since(1).keys) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(large_table.changes_since(2).rows) == [(2, "c"), (2, "d")]


def test_similar_sized_deltas_merge_until_large_enough_for_full_compaction(
    spark, large_table
):
    def upsert_and_compact(start, end):
        large_table.replace(make_games_df(spark, start, end))
        large_table.fold()
        large_table.expire()
        return list_version_folders(large_table)

    assert upsert_and_compact(5000, 5300) == ["1-full", "2-fold2"]
    assert upsert_and_compact(5300, 5600) == ["1-full", "3-fold2"]
    assert upsert_and_compact(5599, 5601) == ["1-full", "3-fold2", "4-fold4"]
    assert upsert_and_compact(4000, 9000) == ["5-full"]
    assert to_sorted_tuples(large_table.read()) == to_sorted_tuples(
        make_games_df(spark, 0, 9000)
    )


def test_expire_deletes_only_superseded_folders_from_same_run(spark, table, rows):
    reopened_table = KeyedTable(spark, table.path, SCHEMA)
    reopened_table.replace(rows((1, "d")))
    reopened_table.compact()
    reopened_table.replace(rows((2, "e")))
    reopened_table.expire()
    assert [folder.split("/")[-1][:15] for folder in table.superseded_folders()] == [
        "0000000001-full"
    ]
    assert to_sorted_tuples(table.read()) == [(1, "d"), (2, "e"), (3, None)]
    assert table.changes_since(1) is None and to_sorted_tuples(
        table.changes_since(2).keys
    ) == [(2,)]


@pytest.mark.parametrize(
    "wanted", [[], [2], [2, 2**40], [n * 2**20 + 2 for n in range(300)]]
)
def test_lookup_finds_sparse_keys(table, rows, wanted):
    table.replace(rows((2**40, "far"), (2**20 + 2, "near")))
    expected = [
        row
        for row in [(2, "c"), (2**20 + 2, "near"), (2**40, "far")]
        if row[0] in wanted
    ]
    assert (
        to_sorted_tuples(table.lookup(rows(*((game_id, None) for game_id in wanted))))
        == expected
    )


def test_lookup_pushes_down_id_range_filters(table, rows):
    plan = get_physical_plan(table.lookup(rows((2, None), (3, None))))
    assert "GreaterThanOrEqual(game_id,2), LessThanOrEqual(game_id,3)" in plan
