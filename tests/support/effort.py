"""Collect Spark job metrics for a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def effort_of(spark):
    """Yield a metrics object that is populated when the block exits.

    It holds `jobs` (job count), `read` (input records) and `shuffled` (shuffle write records).
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages first. They did no work, so totals are unaffected.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.jobs = len(job_ids)
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
