"""Time keys, status messages and reports derived from the run log of scheduled workflows."""

from pyspark.sql import DataFrame, SparkSession

from marquee.functions import timekeys
from marquee.plans.status import (
    SIGNED_MESSAGES,
    Outbox,
    RecordedWebhook,
    build_signed_messages,
)
from marquee.reports.runs import (
    interval_activity,
    find_catch_up_intervals,
    load_windows,
    adjacent_run_dates,
    resume_points,
    run_contexts,
    scheduled_input,
)
from marquee.sources.csv_files import current_records
from marquee.sources.tables import read_table
from marquee.store.scratch import new_scratch_path


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task attempt's logical timestamp in the five UTC formats."""
    attempts_df = read_table(spark, data_dir, "task_runs").select(
        "attempt_id", "logical_ts"
    )
    return attempts_df.withColumns(timekeys.date_keys("logical_ts"))


def local_hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task attempt's hour key in Seoul time, with its year, month, day and hour components."""
    attempts_df = read_table(spark, data_dir, "task_runs").select(
        "attempt_id", "logical_ts"
    )
    return attempts_df.withColumn(
        "hour_key", timekeys.hour_key("logical_ts")
    ).withColumns(timekeys.hour_parts("hour_key"))


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's data interval and date keys, plus its hour key and folder in Seoul time."""
    return run_contexts(read_table(spark, data_dir, "task_runs"))


def adjacent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's previous and next calendar days and scheduled execution dates."""
    return adjacent_run_dates(read_table(spark, data_dir, "task_runs"))


def interval_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task attempts by clock hour and by daily schedule interval."""
    return interval_activity(read_table(spark, data_dir, "task_runs"))


def missed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals for which each step needs a catch-up run."""
    return find_catch_up_intervals(read_table(spark, data_dir, "task_runs"))


def previous_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous successful run for each run."""
    return resume_points(read_table(spark, data_dir, "task_runs"))


def incremental_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's load window since the previous successful run, with its input row count."""
    records_df = current_records(read_table(spark, data_dir, "hourly_files"))
    inputs_df = scheduled_input(read_table(spark, data_dir, "chart_raw"), records_df)
    return load_windows(read_table(spark, data_dir, "task_runs"), inputs_df)


def _build_populated_outbox(spark: SparkSession, data_dir: str) -> Outbox:
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"), SIGNED_MESSAGES)
    outbox.add(build_signed_messages(read_table(spark, data_dir, "task_runs")))
    return outbox


def status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox contents: an OK message and heartbeat per successful step and hour."""
    return _build_populated_outbox(spark, data_dir).read()


def deliver_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded webhook responses and return each outbox message's delivery state."""
    outbox = _build_populated_outbox(spark, data_dir)
    outbox.deliver(RecordedWebhook(read_table(spark, data_dir, "webhook_responses")))
    return outbox.states().drop("heartbeat", "payload")
