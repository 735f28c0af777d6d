"""Input metrics for Spark jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of rows its tasks read from files, including scratch tables."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
