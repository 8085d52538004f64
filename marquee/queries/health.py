"""Data quality and reliability reports for inputs and workflows."""

from pyspark.sql import DataFrame, SparkSession

from marquee.reports import health
from marquee.sources.responses import validate_responses
from marquee.sources.tables import read_table


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed failures by cause, and requests that succeeded on retry, per day and slice."""
    return health.feed_failures(
        validate_responses(read_table(spark, data_dir, "chart_responses"))
    )


def feed_list_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's lists with invalid row numbers, duplicate films or shares that do not sum to about 100%."""
    return health.list_anomalies(
        validate_responses(read_table(spark, data_dir, "chart_responses"))
    )


def hourly_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records in each redelivered CSV file."""
    return health.file_revisions(read_table(spark, data_dir, "hourly_files"))


def hourly_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, late and redelivered CSV files for every hour."""
    return health.hourly_delivery_stats(read_table(spark, data_dir, "hourly_files"))


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts, retry counts and durations for each workflow step."""
    return health.step_outcomes(read_table(spark, data_dir, "task_runs"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent attempts per workflow and hour against a concurrency limit of five."""
    return health.workflow_load(read_table(spark, data_dir, "task_runs"))


def out_of_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that a step started before completing the previous interval."""
    return health.early_starts(read_table(spark, data_dir, "task_runs"))
