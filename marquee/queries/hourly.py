"""ETL and reporting queries for the hourly CSV files."""

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.hourly import (
    HourlyStore,
    convert_to_parquet,
    load_hours,
    aggregate_by_name,
    update_latest_values,
)
from marquee.reports.hourly import infer_column_types, roll_up
from marquee.sources.csv_files import current_records
from marquee.sources.tables import read_table
from marquee.store.scratch import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and inferred column types for every delivered file."""
    return infer_column_types(read_table(spark, data_dir, "hourly_files"))


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest delivery of each CSV file to a single Parquet table and read it back."""
    return convert_to_parquet(
        read_table(spark, data_dir, "hourly_files"), new_scratch_path(spark, "csv")
    )


def hourly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records into hourly partitions (Seoul time) and return totals per hour and name."""
    store = HourlyStore.at(spark, new_scratch_path(spark, "hourly"))
    load_hours(read_table(spark, data_dir, "hourly_files"), store)
    return store.totals.read()


def hourly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per hour and name directly from the files, without writing to storage."""
    return aggregate_by_name(
        current_records(read_table(spark, data_dir, "hourly_files"))
    )


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly records into daily and monthly aggregates, per name and overall."""
    return roll_up(current_records(read_table(spark, data_dir, "hourly_files")))


def hourly_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each id."""
    return update_latest_values(
        read_table(spark, data_dir, "hourly_files"), new_scratch_path(spark, "latest")
    ).read()
