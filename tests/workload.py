"""Helpers for collecting Spark shuffle, output and task metrics in tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Total shuffle writes, output bytes and completed tasks for the jobs in a measured block."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    metrics = WorkloadMetrics()
    start_stage_id = _run_marker_stage(spark)
    yield metrics
    end_stage_id = _run_marker_stage(spark)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage_id in range(start_stage_id + 1, end_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage_data = status_store.lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage_data.shuffleWriteRecords()
            metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
            metrics.written_bytes += stage_data.outputBytes()
            metrics.tasks += stage_data.numCompleteTasks()


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a no-op stage and return its ID once all pending listener events are processed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        spark.range(1).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc.statusTracker().getJobIdsForGroup(job_group)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds)
