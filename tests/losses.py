"""Simulates executor loss in a local Spark session by discarding shuffle output."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def losing_shuffle_output(spark):
    """Discard all shuffle output whenever a job starts, and assert that a stage was retried.

    Every step after a shuffle runs as a separate job, so its shuffle input is missing and Spark
    has to recompute it.
    """
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    seen_job_ids = set()
    stop_event = threading.Event()

    def discard_shuffle_output():
        while not stop_event.wait(0.001):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                seen_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(discard_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(None, map(status_tracker.getJobInfo, seen_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage missed its input"
