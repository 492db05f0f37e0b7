"""Task count scales with row count, so task size stays bounded."""

import pytest

from tests.support import assert_same_rows
from wardcast import plans, session


def max_tasks_per_stage(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        info.numTasks
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id))
    )


@pytest.mark.parametrize("job", [plans.new_case_features, plans.probability_metrics])
def test_task_count_scales_with_rows_and_session_conf_is_unchanged(
    cluster, awkward_dir, monkeypatch, job
):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    expected = job(cluster, awkward_dir).toArrow()
    original_conf = cluster.conf.getAll
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 100)
    cluster.sparkContext.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        assert_same_rows(job(cluster, awkward_dir), expected)
    finally:
        cluster.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_tasks_per_stage(cluster, job.__name__) > 16
    assert cluster.conf.getAll == original_conf
