"""Collect Spark task metrics for an action: input rows, shuffle writes and task counts."""

import uuid
from typing import NamedTuple

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class TaskMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    most_tasks: int
    read_rows: int


def get_job_group_metrics(spark, group_id):
    """Return a job group's shuffle and input totals, and its maximum task count per stage."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(group_id)
    status_store = jvm_context.statusStore()
    # Long sessions evict skipped stages first. Every executed stage must still be in the store.
    retained_stage_ids = filter(
        tracker.getStageInfo,
        {s for j in job_ids for s in tracker.getJobInfo(j).stageIds},
    )
    executed_stages = [
        s
        for s in map(status_store.lastStageAttempt, retained_stage_ids)
        if s.status().name() != "SKIPPED"
    ]
    assert (
        len(executed_stages)
        >= sum(status_store.job(job_id).numCompletedStages() for job_id in job_ids)
        > 0
    )
    return TaskMetrics(
        sum(stage.shuffleWriteRecords() for stage in executed_stages),
        sum(stage.shuffleWriteBytes() for stage in executed_stages),
        max(stage.numCompleteTasks() for stage in executed_stages),
        sum(stage.inputRecords() for stage in executed_stages),
    )


def collect_task_metrics(spark, action):
    """Run `action` and return the `TaskMetrics` of all jobs it triggers."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_metrics(spark, group_id)
