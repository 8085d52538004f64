"""Streaming jobs. Each processes all available input, stops, and returns the contents of its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.operators.dimension import to_dated_dimension, select_labels
from marquee.operators.merge import merge_slices
from marquee.periods import in_periods
from marquee.plans.enrichment import make_day_reader
from marquee.plans.status import OK_MESSAGES, Outbox
from marquee.queries import CHART_YEAR
from marquee.schemas import DATED_LABELS, RAW_CHART
from marquee.sources.tables import read_table, stream_table
from marquee.store.charts import ChartStore
from marquee.store.partitioned import PartitionedTable
from marquee.store.scratch import ScratchSpace, new_scratch_path
from marquee.store.snapshots import SnapshotTable
from marquee.streaming import chart, hourly, markers
from marquee.streaming.batches import StreamConfig


def _new_run(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "progress"))


def _new_table(spark: SparkSession, schema: StructType) -> PartitionedTable:
    return PartitionedTable(spark, new_scratch_path(spark, "stream"), schema)


def stream_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day that has a merge completion marker."""
    table = _new_table(spark, markers.DAILY_SUMMARY_SCHEMA)
    raw_reader = make_day_reader(read_table(spark, data_dir, "chart_raw"))
    marker_stream = stream_table(spark, data_dir, "done_markers")
    markers.summarise_new_days(
        marker_stream, raw_reader, table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored label dimension from each day with a merge marker and return its labels."""
    dimension = SnapshotTable(spark, new_scratch_path(spark, "dimension"), DATED_LABELS)
    dimension.publish(to_dated_dimension(read_table(spark, data_dir, "movie_labels")))
    marker_stream = stream_table(spark, data_dir, "done_markers")
    raw_reader = make_day_reader(read_table(spark, data_dir, "chart_raw"))
    markers.stream_dimension_updates(
        marker_stream, raw_reader, dimension, _new_run(spark)
    ).awaitTermination()
    return select_labels(dimension.read())


def stream_enrich_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched chart for the days of the chart year that have a merge marker."""
    store = ChartStore.at(spark, new_scratch_path(spark, "enrich"))
    marker_stream = stream_table(spark, data_dir, "done_markers")
    labels_df = read_table(spark, data_dir, "movie_labels")
    raw_df = read_table(spark, data_dir, "chart_raw").filter(in_periods(CHART_YEAR))
    with ScratchSpace(spark) as scratch:
        merged_reader = make_day_reader(scratch.keep(merge_slices(raw_df)))
        markers.stream_enrichment(
            marker_stream, merged_reader, store, _new_run(spark), labels_df, CHART_YEAR
        ).awaitTermination()
    return store.enriched.read()


def stream_ingest_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest usable response to each request and return the raw chart."""
    store = ChartStore.at(spark, new_scratch_path(spark, "ingest"))
    chart.ingest_responses(
        stream_table(spark, data_dir, "chart_responses"), store, _new_run(spark)
    ).awaitTermination()
    return store.raw.read().select("request_id", "response_id", *RAW_CHART.names)


def stream_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, merge and enrich the feed responses, returning the enriched chart for the year's complete days."""
    store = ChartStore.at(spark, new_scratch_path(spark, "chart"))
    labels_df = read_table(spark, data_dir, "movie_labels")
    chart.run_chart_streams(
        stream_table(spark, data_dir, "chart_responses"),
        store,
        _new_run(spark),
        labels_df,
        CHART_YEAR,
    )
    return store.enriched.read()


def stream_day_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when all five slices became available for each day."""
    table = _new_table(spark, chart.READINESS_SCHEMA)
    chart.track_readiness(
        stream_table(spark, data_dir, "chart_responses"), table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_merge_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all available raw rows and return the merged chart."""
    store = ChartStore.at(spark, new_scratch_path(spark, "merge"))
    chart.merge_raw_stream(
        stream_table(spark, data_dir, "chart_raw"), store, _new_run(spark)
    ).awaitTermination()
    return store.merged.read()


def stream_hourly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly file counts, record counts and totals, using only the latest delivery of each file."""
    table = _new_table(spark, hourly.HOURLY_TOTALS_SCHEMA)
    hourly.stream_hourly_totals(
        stream_table(spark, data_dir, "hourly_files"), table, _new_run(spark)
    ).awaitTermination()
    return table.read().drop("dt")


def stream_wiki_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic totals for each site."""
    table = _new_table(spark, hourly.SITE_TOTALS_SCHEMA)
    hourly.stream_site_totals(
        stream_table(spark, data_dir, "wiki_lines"), table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue one OK message per successful step and hour and return the outbox contents."""
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"), OK_MESSAGES)
    hourly.enqueue_success_notifications(
        stream_table(spark, data_dir, "task_runs"), outbox, _new_run(spark)
    ).awaitTermination()
    return outbox.read()
