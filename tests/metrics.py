"""Helpers for collecting Spark task metrics for an action."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session Spark evicts skipped stages first, even recent ones. They ran no tasks, so ignore them.
    return [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
