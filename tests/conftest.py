import inspect
import os
from pathlib import Path

import pytest

from courtflow.session import build_session
from tests.support.compare import run_in_parallel
from tests.support.odd_season import generate_edge_case_season
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session(local_cores=min(os.cpu_count(), 8), settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def season_dir() -> str:
    """A season of about a hundred games."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_season_dir() -> str:
    """A season of about a thousand games, large enough for model evaluation."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_season(seed=1)
    )


@pytest.fixture(scope="module", params=["season_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize tests over the standard and edge-case seasons."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def wide_spark(spark):
    """A session with automatic broadcast joins and partition coalescing disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def side_by_side(request, tmp_path_factory):
    """Run all tests that use this fixture concurrently, since each mostly waits for Spark to plan small jobs.

    These tests may use ``tmp_path`` and session-scoped fixtures, and must not change a shared session's configuration.
    """

    def resolve_fixtures(test):
        return [
            (
                tmp_path_factory.mktemp("test")
                if name == "tmp_path"
                else request.getfixturevalue(name)
            )
            for name in inspect.signature(test).parameters
        ]

    tests = [
        item.function
        for item in request.session.items
        if "side_by_side" in item.fixturenames
    ]
    args_by_test = {test: resolve_fixtures(test) for test in tests}
    return run_in_parallel(
        lambda test: test(*args_by_test[test]), [(test,) for test in tests]
    )


def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test already run by ``side_by_side`` instead of running it again."""
    if "side_by_side" not in pyfuncitem.fixturenames:
        return None
    pyfuncitem.funcargs["side_by_side"][(pyfuncitem.function,)].result()
    return True
