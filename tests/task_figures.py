"""Helpers for capturing Spark task I/O metrics in scalability tests."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]


def make_synthetic_rows(spark, n_rows: int):
    """Build a DataFrame with an ``id``, features ``a``, ``b`` and ``c``, and a binary ``label``."""
    columns = (
        "id",
        "id % 7 AS a",
        "id % 11 AS b",
        "id % 13 AS c",
        "int(a + b > 8) AS label",
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(*columns)
