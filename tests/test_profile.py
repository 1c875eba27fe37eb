"""Tests for column profiling on synthetic exports."""

from tests.builders import record, write_export
from thumbscale.jobs import profile


def test_distinct_count_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(profile, "_TASK_BYTES", 1000)
    path, sc = tmp_path / "1.csv", spark.sparkContext
    write_export(path, [record(seq, f"review {seq}") for seq in range(400)])
    sc.addJobTag("profile")
    try:
        column_stats = {
            row.column_name: row
            for row in profile.profile_columns(spark, str(path)).collect()
        }
    finally:
        sc.removeJobTag("profile")
    assert column_stats["seq"].n_distinct == column_stats["body"].n_distinct == 400

    tracker = sc.statusTracker()
    jobs = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag("profile")
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= path.stat().st_size // 1000 > 20
