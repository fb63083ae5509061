"""Simulate executor loss in a single-executor session by dropping its shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Drop all shuffle output whenever new jobs run inside the block, and yield the affected job IDs.

    Output is not dropped again until those jobs finish, so no stage exhausts its retries.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
