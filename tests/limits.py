"""Helpers for lowering Spark size thresholds to simulate large tables, and for recording stage metrics."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def override_broadcast_threshold(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager:
    """Temporarily set the broadcast join threshold to ``n_bytes``; -1 disables automatic broadcasts."""
    return _override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", n_bytes)


def override_split_size(spark: SparkSession, n_bytes: int) -> AbstractContextManager:
    """Temporarily set the maximum file split size to ``n_bytes``."""
    return _override_conf(spark, "spark.sql.files.maxPartitionBytes", n_bytes)


class StageMetrics(NamedTuple):
    """Task metrics aggregated over one stage."""

    tasks: int
    rows_received: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_job() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    stages, start_job_id = [], run_marker_job()
    yield stages
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(start_job_id + 1, run_marker_job()),
    )
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        row_counts = (
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        stages.append(StageMetrics(stage.numCompleteTasks(), *row_counts))
