"""Collect stage metrics for the Spark jobs run in a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager

_MEASURES = ("inputBytes", "shuffleWriteBytes", "numCompleteTasks")


@contextmanager
def measured(spark):
    """Yield a counter that is populated with summed Spark stage metrics when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(job_tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals.update({name: getattr(metrics, name)() for name in _MEASURES})
