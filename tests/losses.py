"""Simulate executor loss by unregistering shuffle output while jobs are running."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once during each job, and assert that at least one stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs: set[int] = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        status_tracker.getStageInfo(stage)
        for job in affected_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    )
    assert any(
        stage and stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to run again"
