"""Test that concurrently submitted jobs behave as if they ran on the calling thread."""

from threading import Barrier
from time import sleep

import pytest

from courtflow.session import run_concurrently
from courtflow.sources import paths
from courtflow.sources.scratch import materialize, short_lived_tables


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)
    results = run_concurrently(
        spark, lambda: ("first", barrier.wait()), lambda: ("second", barrier.wait())
    )
    assert [name for name, _ in results] == ["first", "second"]


def test_exception_propagates_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: completed.append(sleep(0.2)))
    assert completed


def test_steps_inherit_local_properties_and_short_lived_table_scope(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    with short_lived_tables(spark):
        owner, files = run_concurrently(
            spark,
            lambda: context.getLocalProperty("owner"),
            lambda: materialize(spark.range(1)).inputFiles(),
        )
    context.setLocalProperty("owner", None)
    assert owner == "nightly" and not paths.exists(spark, files[0])
