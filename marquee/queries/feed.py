"""Queries that parse feed responses and ingest them into the raw chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marquee.functions.labels import LABEL_COLUMNS
from marquee.operators import merge
from marquee.periods import in_periods
from marquee.plans.chart_load import ingest
from marquee.queries import CHART_YEAR
from marquee.reports.loads import profile_fields, reload_changes
from marquee.schemas import RAW_CHART
from marquee.sources.feed import RecordedFeed, scan_feed
from marquee.sources.responses import (
    FIELD_MAPPING,
    is_usable,
    validate_responses,
    parse_records,
)
from marquee.sources.tables import read_table
from marquee.store.charts import ChartStore
from marquee.store.scratch import new_scratch_path


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed, allowing one retry per request, and return each request's outcome."""
    return scan_feed(RecordedFeed(read_table(spark, data_dir, "chart_responses")))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each record field in the feed is present, blank or missing per day."""
    return profile_fields(
        validate_responses(read_table(spark, data_dir, "chart_responses"))
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from every usable response, including superseded responses."""
    usable_responses = validate_responses(
        read_table(spark, data_dir, "chart_responses")
    ).filter(is_usable())
    return parse_records(usable_responses).select("response_id", *FIELD_MAPPING)


def tag_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each response with the day, slice and labels derived from its request."""
    tagged_responses = merge.tag_slice(read_table(spark, data_dir, "chart_responses"))
    return tagged_responses.select("response_id", "dt", "slice_name", *LABEL_COLUMNS)


def ingest_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the year's raw chart from the latest usable response to each request."""
    store = ChartStore.at(spark, new_scratch_path(spark, "ingest"))
    ingest(read_table(spark, data_dir, "chart_responses"), store, CHART_YEAR)
    return store.raw.read().select(RAW_CHART.names)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that reloading the year's complete days would add, remove or revise."""
    responses = read_table(spark, data_dir, "chart_responses").filter(
        in_periods(CHART_YEAR)
    )
    return reload_changes(
        read_table(spark, data_dir, "chart_raw"), validate_responses(responses)
    )


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload complete days into the stored raw chart and return row counts and audience per day and slice."""
    store = ChartStore.at(spark, new_scratch_path(spark, "reload"))
    store.raw.replace(read_table(spark, data_dir, "chart_raw").to(store.raw.schema))
    report = ingest(
        read_table(spark, data_dir, "chart_responses"),
        store,
        CHART_YEAR,
        only_complete=True,
    )
    return (
        store.raw.read()
        .groupBy("dt", "slice_name")
        .agg(count("*").alias("row_count"), F.sum("audi_cnt").alias("audience"))
        .withColumn("reloaded", in_periods(report.complete))
    )
