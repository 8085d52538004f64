"""Data quality checks and repairs for the raw chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marquee.functions.labels import FILM_KEY
from marquee.plans.repair import deduplicate_table, validate
from marquee.queries import CHART_YEAR
from marquee.reports.labels import (
    find_label_conflicts,
    count_label_sources,
    reconcile_slices,
)
from marquee.reports.loads import backfill_plan, day_status, check_volumes
from marquee.schemas import RAW_CHART
from marquee.sources.tables import read_table
from marquee.store.partitioned import PartitionedTable
from marquee.store.scratch import new_scratch_path


def validate_raw_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw chart and return the quarantined rows, each with the first check it failed."""
    _, quarantine = validate(
        read_table(spark, data_dir, "chart_raw"), new_scratch_path(spark, "validate")
    )
    return quarantine.read().select(
        "dt", "slice_name", FILM_KEY, "audi_cnt", "sales_amt", "reason"
    )


def remove_rerun_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored copy of the raw chart and return daily statistics from before and after."""
    scratch_dir = new_scratch_path(spark, "repair")
    table = PartitionedTable(spark, f"{scratch_dir}/chart", RAW_CHART)
    table.replace(read_table(spark, data_dir, "chart_raw"))
    before_df = deduplicate_table(table, f"{scratch_dir}/journal")
    after_df = (
        table.read()
        .groupBy("dt")
        .agg(count("*").alias("rows_after"), F.sum("audi_cnt").alias("audience_after"))
    )
    return before_df.join(after_df, "dt").select(
        "dt", "rows_before", "rows_after", "most_copies", "audience_after", "rewritten"
    )


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill action for every day of the chart year."""
    return backfill_plan(read_table(spark, data_dir, "chart_raw"), CHART_YEAR)


def committed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's status from the completion markers and the number of rows visible to consumers."""
    return day_status(
        read_table(spark, data_dir, "chart_raw"),
        read_table(spark, data_dir, "done_markers"),
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slice's daily row count with the same weekday of the previous four weeks."""
    return check_volumes(read_table(spark, data_dir, "chart_raw"))


def slice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the film, label and audience mismatches between each day's slices."""
    return reconcile_slices(read_table(spark, data_dir, "chart_raw"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with conflicting values for a label, and where and when each value was observed."""
    return find_label_conflicts(
        read_table(spark, data_dir, "chart_raw"),
        read_table(spark, data_dir, "movie_labels"),
    )


def label_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's labels by source, including those that remain unfilled."""
    return count_label_sources(
        read_table(spark, data_dir, "chart_raw"),
        read_table(spark, data_dir, "movie_labels"),
    )
