"""Collect shuffle and task metrics for Spark stages."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    shuffled_bytes: int
    shuffled_rows_read: int
    tasks: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return metrics for its stages, including those from threads and streams it starts."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict stages from the status store, starting with skipped stages.
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt,
        filter(sc.statusTracker().getStageInfo, stage_ids),
    )
    stages = (
        StageMetrics(
            attempt.shuffleWriteBytes(),
            attempt.shuffleReadRecords(),
            attempt.numCompleteTasks(),
        )
        for attempt in attempts
    )
    return [stage for stage in stages if stage.tasks]
