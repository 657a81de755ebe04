"""Test that intermediate tables are written only to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from courtflow.sources.scratch import (
    IterationCheckpoint,
    get_checkpoint_root,
    materialize,
    short_lived_tables,
)


def get_data_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_session_without_checkpoint_dir(master: str):
    """Return a mock session with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_under_session_checkpoint_dir(spark):
    assert get_data_dir(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_session_without_checkpoint_dir(master))


def test_local_session_creates_and_reuses_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert Path(get_checkpoint_root(session)).is_dir()
    assert get_checkpoint_root(session) == get_checkpoint_root(session)


def test_iteration_retains_only_latest_checkpoint(spark):
    checkpoint = IterationCheckpoint()
    state_df = spark.range(4)
    step_dirs = []
    for _ in range(3):
        state_df, metrics = checkpoint.advance(
            state_df.withColumn("id", F.col("id") * 2), total=F.sum("id")
        )
        step_dirs.append(get_data_dir(state_df))
    assert metrics == {"total": 48}
    assert [path.exists() for path in step_dirs] == [False, False, True]


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    before_dir = get_data_dir(materialize(spark.range(1)))
    with short_lived_tables(spark):
        scoped_dir = get_data_dir(materialize(spark.range(1)))
    after_dir = get_data_dir(materialize(spark.range(1)))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]
