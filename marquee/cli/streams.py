"""Commands for the streaming jobs. Each processes its backlog and exits unless a trigger interval is set."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.cli.options import (
    DUMPS_OPTION,
    OUT_OPTION,
    RECORD_PATH_OPTION,
    SEED_LABELS_OPTION,
    STORE_OPTIONS,
    CommandGroup,
    open_store,
    option,
    read_seed_labels,
)
from marquee.plans.status import OK_MESSAGES, Outbox
from marquee.sources.dumps import stream_dumps
from marquee.sources.tables import stream_files
from marquee.store.markers import MERGE
from marquee.store.partitioned import PartitionedTable
from marquee.store.snapshots import SnapshotTable
from marquee.streaming import chart, hourly, markers
from marquee.streaming.batches import StreamConfig

commands = CommandGroup()

_RUN_OPTIONS = (
    option(
        "--progress", "folder in which this stream saves its progress", required=True
    ),
    option("--every", "keep running and poll this often, such as '3 minutes'"),
)
_BATCH_SIZE_OPTION = option(
    "--files-per-batch", "the most input files to take at once", type=int
)
_SOURCE_OPTIONS = (
    option(
        "--source", "folder in which the input's Parquet files appear", required=True
    ),
    _BATCH_SIZE_OPTION,
)


def _build_run_config(args: Namespace) -> StreamConfig:
    return StreamConfig(args.progress, args.every)


def _read_source_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return stream_files(spark, args.source, schema, args.files_per_batch)


@commands.taking(
    *_SOURCE_OPTIONS,
    *STORE_OPTIONS,
    RECORD_PATH_OPTION,
    SEED_LABELS_OPTION,
    *_RUN_OPTIONS
)
def stream_chart(spark: SparkSession, args: Namespace) -> None:
    """Ingest, merge and enrich feed responses as they arrive."""
    responses_df = _read_source_stream(spark, args, schemas.RESPONSES)
    store = open_store(spark, args)
    chart.run_chart_streams(
        responses_df,
        store,
        _build_run_config(args),
        read_seed_labels(spark, args),
        record_path=args.record_path,
    )


@commands.taking(*_SOURCE_OPTIONS, *STORE_OPTIONS, RECORD_PATH_OPTION, *_RUN_OPTIONS)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest feed responses as they arrive and mark complete days. A newer response overwrites the older one's rows."""
    responses_df = _read_source_stream(spark, args, schemas.RESPONSES)
    store = open_store(spark, args)
    chart.ingest_responses(
        responses_df, store, _build_run_config(args), args.record_path
    ).awaitTermination()


@commands.taking(*_SOURCE_OPTIONS, OUT_OPTION, RECORD_PATH_OPTION, *_RUN_OPTIONS)
def stream_readiness(spark: SparkSession, args: Namespace) -> None:
    """Maintain a readiness table that tracks when all five slices of a day have arrived."""
    responses_df = _read_source_stream(spark, args, schemas.RESPONSES)
    table = PartitionedTable(spark, args.out, chart.READINESS_SCHEMA)
    chart.track_readiness(
        responses_df, table, _build_run_config(args), args.record_path
    ).awaitTermination()


@commands.taking(
    *STORE_OPTIONS,
    option("--source", "folder in which raw rows from elsewhere appear"),
    _BATCH_SIZE_OPTION,
    *_RUN_OPTIONS
)
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge each day and mark it complete as soon as it is ingested, or as external raw rows arrive in any order."""
    store = open_store(spark, args)
    if args.source:
        chart.merge_raw_stream(
            _read_source_stream(spark, args, store.raw.schema),
            store,
            _build_run_config(args),
        ).awaitTermination()
    else:
        chart.merge_landed_days(store, _build_run_config(args)).awaitTermination()


@commands.taking(*STORE_OPTIONS, SEED_LABELS_OPTION, *_RUN_OPTIONS)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich each day in the store as soon as it is marked as merged."""
    store = open_store(spark, args)
    seed_df = read_seed_labels(spark, args)
    merge_markers_df = store.markers.stream(MERGE)
    markers.stream_enrichment(
        merge_markers_df, store.merged.read, store, _build_run_config(args), seed_df
    ).awaitTermination()


@commands.taking(*STORE_OPTIONS, SEED_LABELS_OPTION, OUT_OPTION, *_RUN_OPTIONS)
def stream_dimension(spark: SparkSession, args: Namespace) -> None:
    """Keep a label dimension in sync with the store as days are merged, revised or withheld."""
    store = open_store(spark, args)
    seed_df = read_seed_labels(spark, args)
    dimension = SnapshotTable(spark, args.out, schemas.DATED_LABELS)
    markers.stream_dimension_from_store(
        store, dimension, _build_run_config(args), seed_df
    ).awaitTermination()


@commands.taking(*STORE_OPTIONS, OUT_OPTION, *_RUN_OPTIONS)
def stream_new_days(spark: SparkSession, args: Namespace) -> None:
    """Summarise each day of the store's raw chart as soon as it is marked as merged."""
    store = open_store(spark, args)
    table = PartitionedTable(spark, args.out, markers.DAILY_SUMMARY_SCHEMA)
    markers.summarise_new_days(
        store.markers.stream(MERGE), store.raw.read, table, _build_run_config(args)
    ).awaitTermination()


@commands.taking(*_SOURCE_OPTIONS, OUT_OPTION, *_RUN_OPTIONS)
def stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Update hourly totals as CSV files arrive, including late and redelivered files."""
    table = PartitionedTable(spark, args.out, hourly.HOURLY_TOTALS_SCHEMA)
    hourly.stream_hourly_totals(
        _read_source_stream(spark, args, schemas.DELIVERIES),
        table,
        _build_run_config(args),
    ).awaitTermination()


@commands.taking(DUMPS_OPTION, _BATCH_SIZE_OPTION, OUT_OPTION, *_RUN_OPTIONS)
def stream_page_views(spark: SparkSession, args: Namespace) -> None:
    """Update each site's daily traffic totals as text dumps arrive."""
    lines_df = stream_dumps(spark, args.dumps, args.files_per_batch)
    hourly.stream_site_totals(
        lines_df,
        PartitionedTable(spark, args.out, hourly.SITE_TOTALS_SCHEMA),
        _build_run_config(args),
    ).awaitTermination()


@commands.taking(*_SOURCE_OPTIONS, OUT_OPTION, *_RUN_OPTIONS)
def stream_status(spark: SparkSession, args: Namespace) -> None:
    """Enqueue one OK message per step and hour in an outbox as run log records arrive."""
    outbox = Outbox(spark, args.out, OK_MESSAGES)
    hourly.enqueue_success_notifications(
        _read_source_stream(spark, args, schemas.TASK_RUNS),
        outbox,
        _build_run_config(args),
    ).awaitTermination()
