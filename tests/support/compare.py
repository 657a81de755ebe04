"""Run the SQL definitions and compare tables."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtflow.plans.catalog import QUERIES
from courtflow.plans.definitions import build_sql_query
from courtflow.schemas import SOURCE_SCHEMAS


def run_sql(data_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB against the tables in ``data_dir``; ``overrides`` replaces tables by name."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        source_tables = {
            name: ds.dataset(
                f"{data_dir}/{name}.parquet", schema=to_arrow_schema(schema)
            )
            for name, schema in SOURCE_SCHEMAS.items()
        }
        for name, table in (source_tables | overrides).items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str, **overrides: pa.Table) -> list[dict]:
    """Run the named query's SQL definition and return its rows."""
    return run_sql(data_dir, build_sql_query(name), **overrides).to_pylist()


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def to_sorted_tuples(
    table: DataFrame | pa.Table | list[dict], *columns: str
) -> list[tuple]:
    """Return the selected columns as sorted tuples, nulls first."""
    values = [tuple(row[name] for name in columns or row) for row in to_rows(table)]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _to_sorted_columns(actual) == _to_sorted_columns(expected)
    ):
        return
    actual, expected = to_rows(actual), to_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sort_columns = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in expected),
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *sort_columns),
        to_sorted_tuples(expected, *sort_columns),
    ):
        approx_values = (
            pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(
            approx_values
        ), f"{sort_columns}: {actual_row} instead of {expected_row}"


def _to_sorted_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return dict(zip(sorted_table.column_names, sorted_table.columns))


def run_in_parallel(
    func: Callable, cases: Iterable[tuple[Hashable, ...]]
) -> dict[tuple, Future]:
    """Run all cases concurrently. On small tables, query time is dominated by single-threaded planning."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> Callable[[str], list[dict]]:
    """Run the catalog queries concurrently and return a function that looks up their rows by query name."""
    futures = run_in_parallel(
        lambda name: to_rows(QUERIES[name](spark, data_dir)),
        [(name,) for name in names],
    )
    return lambda name: futures[(name,)].result()
