"""Measure how many rows Spark jobs read from files."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def reading(spark):
    """Yield a counter whose ``rows`` entry is set on exit to the number of rows the block's jobs read from files."""
    context = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics["rows"] = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
