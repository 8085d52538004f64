"""Commands for the daily chart."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from marquee.cli.options import (
    DAY_RANGE_OPTIONS,
    OPTIONAL_DAY_RANGE_OPTIONS,
    OUT_OPTION,
    RECORD_PATH_OPTION,
    SEED_LABELS_OPTION,
    STORE_OPTIONS,
    CommandGroup,
    Status,
    get_requested_days,
    split_days_by_completion,
    open_store,
    option,
    read_seed_labels,
    report_pending_periods,
)
from marquee.functions.labels import FILM_KEY
from marquee.periods import in_periods, list_periods
from marquee.plans import backfill as catching_up
from marquee.plans import chart_load, enrichment, repair
from marquee.plans.custom_slices import SlicedChart
from marquee.schemas import MARKERS, RESPONSES
from marquee.session import create_local_df
from marquee.sources.feed import Endpoint, LiveFeed
from marquee.sources.mixed_layout import read_mixed_layout
from marquee.store.charts import ChartStore
from marquee.store.markers import INGEST

log = logging.getLogger(__name__)
commands = CommandGroup()

_RESPONSES_OPTION = option(
    "--responses",
    "Parquet table of feed responses; by default those that fetch has recorded",
)
_URL_OPTION = option(
    "--url", "address with the places {dt}, {url_param} and {key}", required=True
)
_REDO_OPTION = option(
    "--redo", "also do the days that are finished already", action="store_true"
)


def _read_responses(
    spark: SparkSession, args: Namespace, store: ChartStore
) -> DataFrame:
    if args.responses:
        return spark.read.schema(RESPONSES).parquet(args.responses)
    return store.responses.read(get_requested_days(args))


def _get_load_status(report: chart_load.LoadReport) -> Status:
    log.info("%d days are complete", len(report.complete))
    return report_pending_periods(
        report.incomplete + report.absent, "answers from the feed"
    )


@commands.taking(
    *DAY_RANGE_OPTIONS, *STORE_OPTIONS, _URL_OPTION, RECORD_PATH_OPTION, _REDO_OPTION
)
def fetch(spark: SparkSession, args: Namespace) -> Status:
    """Fetch unmerged days from the live feed, using the API key in CHART_FEED_KEY."""
    store = open_store(spark, args)
    feed = LiveFeed(spark, Endpoint(args.url), record_path=args.record_path)
    markers_df = create_local_df(spark, MARKERS) if args.redo else store.markers.read()
    results_df = chart_load.fetch_unmerged_days(
        feed, markers_df, get_requested_days(args), store.responses, args.record_path
    )
    return report_pending_periods(
        list_periods(results_df.filter("NOT ok")), "answers from the feed"
    )


@commands.taking(
    *DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    _RESPONSES_OPTION,
    RECORD_PATH_OPTION,
    option("--only-complete", "leave incomplete days alone", action="store_true"),
)
def ingest(spark: SparkSession, args: Namespace) -> Status:
    """Ingest feed responses into the raw chart, overwriting the daily partitions they cover."""
    store = open_store(spark, args)
    responses_df = _read_responses(spark, args, store)
    return _get_load_status(
        chart_load.ingest(
            responses_df,
            store,
            get_requested_days(args),
            args.record_path,
            args.only_complete,
        )
    )


@commands.taking(
    *OPTIONAL_DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    option("--folders", "root of the day folders", required=True),
)
def import_folders(spark: SparkSession, args: Namespace) -> None:
    """Import a raw chart whose daily partitions mix top-level files with subpartitions by label."""
    chart_load.import_raw_chart(
        read_mixed_layout(spark, args.folders, get_requested_days(args)),
        open_store(spark, args),
    )


@commands.taking(
    *OPTIONAL_DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    option("--raw", "Parquet table to merge instead of the store's raw chart"),
)
def merge(spark: SparkSession, args: Namespace) -> Status:
    """Merge each day's five slices into one ranked chart and mark it complete."""
    store = open_store(spark, args)
    days = get_requested_days(args)
    if args.raw:
        raw_df = spark.read.schema(store.raw.schema).parquet(args.raw)
        ready_days = set(
            list_periods(raw_df if days is None else raw_df.filter(in_periods(days)))
        )
    else:
        ready_days, _ = split_days_by_completion(store, INGEST, days)
        raw_df = store.raw.read(ready_days)
    chart_load.merge(raw_df, store, ready_days)
    return report_pending_periods(set(days or ()) - ready_days, "a complete raw chart")


@commands.taking(
    *DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    _RESPONSES_OPTION,
    RECORD_PATH_OPTION,
    _REDO_OPTION,
)
def daily(spark: SparkSession, args: Namespace) -> Status:
    """Ingest and merge the requested days. A day with a failed slice is not published."""
    store = open_store(spark, args)
    responses_df = _read_responses(spark, args, store)
    return _get_load_status(
        chart_load.load_days(
            responses_df, store, get_requested_days(args), args.redo, args.record_path
        )
    )


@commands.taking(*DAY_RANGE_OPTIONS, *STORE_OPTIONS, SEED_LABELS_OPTION, _REDO_OPTION)
def enrich(spark: SparkSession, args: Namespace) -> Status:
    """Update the label dimension from merged days and use it to fill their missing labels."""
    store = open_store(spark, args)
    seed_df = read_seed_labels(spark, args)
    report = enrichment.enrich(
        store.merged.read,
        store.markers.read(),
        store,
        get_requested_days(args),
        seed_df,
        args.redo,
    )
    log.info(
        "enriched %d days and restated %d", len(report.enriched), len(report.restated)
    )
    return Status.WAITING if report.pending else Status.DONE


@commands.taking(
    *DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    _RESPONSES_OPTION,
    RECORD_PATH_OPTION,
    SEED_LABELS_OPTION,
)
def backfill(spark: SparkSession, args: Namespace) -> Status:
    """Backfill all chart jobs, skipping completed work, and print an audit of each day."""
    store = open_store(spark, args)
    days = get_requested_days(args)
    report = catching_up.backfill(
        _read_responses(spark, args, store),
        store,
        days,
        read_seed_labels(spark, args),
        args.record_path,
    )
    catching_up.audit_backfill(store, report).orderBy("dt").show(len(days))
    return _get_load_status(report)


@commands.taking(
    *DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    _RESPONSES_OPTION,
    RECORD_PATH_OPTION,
    SEED_LABELS_OPTION,
)
def reload(spark: SparkSession, args: Namespace) -> Status:
    """Reload published days and restate downstream data. Days with incomplete responses are left unchanged."""
    store = open_store(spark, args)
    seed_df = read_seed_labels(spark, args)
    responses_df = _read_responses(spark, args, store)
    return _get_load_status(
        catching_up.reload_days(
            responses_df, store, get_requested_days(args), seed_df, args.record_path
        )
    )


@commands.taking(
    *DAY_RANGE_OPTIONS,
    option("--responses", "Parquet table of feed responses", required=True),
    option(
        "--label",
        "a request parameter and its column, such as areaCd=area_cd; repeatable",
        action="append",
    ),
    option("--key", "column that identifies what is listed", default=FILM_KEY),
    OUT_OPTION,
    RECORD_PATH_OPTION,
)
def custom_slices(spark: SparkSession, args: Namespace) -> Status:
    """Ingest and merge a feed sliced by custom request parameters."""
    responses_df = spark.read.schema(RESPONSES).parquet(args.responses)
    days = get_requested_days(args)
    param_to_column = dict(label.split("=", 1) for label in args.label or ())
    loaded_days = SlicedChart(spark, args.out, param_to_column, args.key).load(
        responses_df, days, args.record_path
    )
    return report_pending_periods(
        set(days).difference(loaded_days), "answers from the feed"
    )


@commands.taking(*OPTIONAL_DAY_RANGE_OPTIONS, *STORE_OPTIONS, OUT_OPTION)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the raw chart into valid and quarantined rows."""
    days = get_requested_days(args)
    repair.validate(open_store(spark, args).raw.read(days), args.out, days)


@commands.taking(*OPTIONAL_DAY_RANGE_OPTIONS, *STORE_OPTIONS)
def remove_copies(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the raw chart by rewriting the daily partitions that contain duplicate rows."""
    report_df = repair.deduplicate_table(
        open_store(spark, args).raw, f"{args.store}/repairs", get_requested_days(args)
    )
    log.info(
        "rewritten: %s",
        ", ".join(list_periods(report_df.filter("rewritten"))) or "nothing",
    )
