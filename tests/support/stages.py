"""Helpers for collecting Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_shuffled: int
    rows_read: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage that ran inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    start_marker_id = _run_marker_stage(spark)
    yield stages
    end_marker_id = _run_marker_stage(spark)
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(start_marker_id + 1, end_marker_id):
        # In a long-running session, Spark evicts skipped stages immediately, so the stage info may be missing.
        info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
        if info and info.numCompletedTasks:
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(
                    info.numCompletedTasks,
                    attempt.shuffleWriteRecords(),
                    attempt.inputRecords(),
                )
            )


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a no-op stage and return its stage ID."""
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .collect()[0]
    )
