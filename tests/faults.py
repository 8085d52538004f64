"""Fault injection helpers that simulate driver failure and executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession

_POLL_SECONDS = 0.01


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(folder: str, write_no: int = 1) -> Iterator[None]:
    """Raise ``InjectedFailure`` on write number ``write_no`` under ``folder``. Other writes run normally."""
    write_counter = count(1)

    def with_injected_failure(write_method):
        def wrapper(writer, path=None, *args, **options):
            if path and path.startswith(folder) and next(write_counter) == write_no:
                raise InjectedFailure(f"stopped before writing {path}")
            return write_method(writer, path, *args, **options)

        return wrapper

    with patch.multiple(
        DataFrameWriter,
        save=with_injected_failure(DataFrameWriter.save),
        parquet=with_injected_failure(DataFrameWriter.parquet),
    ):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output once per ``every`` jobs.

    This causes fetch failures and retries of upstream stages. Yields the IDs of the jobs running at each loss.
    """
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_job_ids = []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or active_job_ids[-1] >= affected_job_ids[-1] + every
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.append(active_job_ids[-1])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def count_retried_stages(spark: SparkSession, job_ids: list[int]) -> int:
    """Count the stages of the given jobs that needed more than one attempt."""
    status_tracker = spark.sparkContext.statusTracker()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)
