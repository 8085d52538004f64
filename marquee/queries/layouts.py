"""Queries that write data in each partition layout and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from marquee.functions.labels import LABEL_COLUMNS
from marquee.periods import day_range
from marquee.plans.hourly import write_by_hour
from marquee.schemas import RAW_CHART
from marquee.sources.mixed_layout import read_mixed_layout, write_mixed_layout
from marquee.sources.tables import read_table
from marquee.store.partitioned import HOURLY, PartitionedTable
from marquee.store.scratch import new_scratch_path


def partition_scan(
    spark: SparkSession, data_dir: str, day: str = "20240101"
) -> DataFrame:
    """Write the raw chart partitioned by day and read back a single partition."""
    table = PartitionedTable(spark, new_scratch_path(spark, "by-day"), RAW_CHART)
    table.replace(read_table(spark, data_dir, "chart_raw"))
    return table.read(day_range(day))


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw chart partitioned by day and both labels, and return row count and audience per partition."""
    table = PartitionedTable(
        spark, new_scratch_path(spark, "by-labels"), RAW_CHART, within=LABEL_COLUMNS
    )
    table.replace(read_table(spark, data_dir, "chart_raw"))
    by_partition = table.read().groupBy("dt", *LABEL_COLUMNS)
    return by_partition.agg(
        count("*").alias("row_count"), F.sum("audi_cnt").alias("audience")
    )


def mixed_layout_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw chart through day partitions that mix data files with subpartitions by either label."""
    root = new_scratch_path(spark, "mixed")
    write_mixed_layout(read_table(spark, data_dir, "chart_raw"), root)
    return read_mixed_layout(spark, root)


def hourly_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log partitioned by year, month, day and hour (Seoul time), and return partition statistics."""
    table = write_by_hour(
        read_table(spark, data_dir, "task_runs"),
        new_scratch_path(spark, "by-hour"),
        "logical_ts",
    )
    by_partition = table.read().groupBy(*HOURLY.levels)
    return by_partition.agg(
        count("*").alias("row_count"),
        count_distinct("attempt_id").alias("attempts"),
        F.min("logical_ts").alias("first_ts"),
        F.max("logical_ts").alias("last_ts"),
    )
