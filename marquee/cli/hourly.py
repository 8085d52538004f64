"""Commands for the page-view dumps, the hourly CSV deliveries and the run log."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from marquee.cli.options import (
    DAY_RANGE_OPTIONS,
    DUMPS_OPTION,
    OPTIONAL_HOUR_RANGE_OPTIONS,
    OUT_OPTION,
    CommandGroup,
    Status,
    get_requested_days,
    get_requested_hours,
    option,
    report_pending_periods,
)
from marquee.functions.timekeys import SEOUL
from marquee.plans.hourly import (
    HourlyStore,
    convert_to_parquet,
    write_by_hour,
    load_hours,
    update_latest_values,
)
from marquee.plans.page_views import ingest_bundles, ingest_dumps
from marquee.plans.status import (
    OK_MESSAGES,
    SIGNED_MESSAGES,
    Outbox,
    Webhook,
    build_signed_messages,
)
from marquee.schemas import DELIVERIES, TASK_RUNS
from marquee.sources.csv_files import read_hourly_csv
from marquee.sources.dumps import bundled_days, dumped_days

log = logging.getLogger(__name__)
commands = CommandGroup()

_FILE_OPTIONS = (
    option("--files", "folder with the files yyyy/MM/dd/HH/*.csv", required=True),
    option(
        "--recorded",
        "--files is a Parquet table of deliveries instead",
        action="store_true",
    ),
)
_RUNS_OPTION = option("--runs", "Parquet table of the run log", required=True)


def _read_deliveries(
    spark: SparkSession, args: Namespace, hours: list[str] | None = None
) -> DataFrame:
    return (
        spark.read.schema(DELIVERIES).parquet(args.files)
        if args.recorded
        else read_hourly_csv(spark, args.files, hours)
    )


@commands.taking(
    *DAY_RANGE_OPTIONS,
    DUMPS_OPTION,
    option("--bundled", "--dumps holds bundles dt=yyyyMMdd/*", action="store_true"),
    OUT_OPTION,
)
def page_views(spark: SparkSession, args: Namespace) -> Status:
    """Ingest page-view dumps into Parquet partitioned by day, quarantining malformed lines."""
    days = get_requested_days(args)
    ingest, list_available_days = (
        (ingest_bundles, bundled_days) if args.bundled else (ingest_dumps, dumped_days)
    )
    ingest(spark, args.dumps, args.out, days)
    return report_pending_periods(
        set(days) - list_available_days(spark, args.dumps), "dumps"
    )


@commands.taking(*OPTIONAL_HOUR_RANGE_OPTIONS, *_FILE_OPTIONS, OUT_OPTION)
def hourly(spark: SparkSession, args: Namespace) -> Status:
    """Load CSV files into Parquet partitioned by hour (Seoul time) and compute hourly totals by name."""
    hours = get_requested_hours(args)
    loaded_hours = load_hours(
        _read_deliveries(spark, args, hours), HourlyStore.at(spark, args.out), hours
    )
    return report_pending_periods(set(hours or ()).difference(loaded_hours), "files")


@commands.taking(*OPTIONAL_HOUR_RANGE_OPTIONS, *_FILE_OPTIONS, OUT_OPTION)
def latest_values(spark: SparkSession, args: Namespace) -> None:
    """Upsert hourly CSV files into a table of the latest record for each id."""
    hours = get_requested_hours(args)
    update_latest_values(_read_deliveries(spark, args, hours), args.out, hours)


@commands.taking(*_FILE_OPTIONS, OUT_OPTION)
def csv_to_parquet(spark: SparkSession, args: Namespace) -> None:
    """Convert all CSV files to one Parquet table."""
    convert_to_parquet(_read_deliveries(spark, args), args.out)


@commands.taking(
    _RUNS_OPTION,
    OUT_OPTION,
    option("--zone", "time zone of the folders", default=SEOUL),
)
def lay_out(spark: SparkSession, args: Namespace) -> None:
    """Write the run log partitioned by local year, month, day and hour."""
    write_by_hour(
        spark.read.schema(TASK_RUNS).parquet(args.runs),
        args.out,
        "logical_ts",
        args.zone,
    )


@commands.taking(_RUNS_OPTION, OUT_OPTION)
def status(spark: SparkSession, args: Namespace) -> None:
    """Enqueue an outbox message for each successful step and hour."""
    Outbox(spark, args.out, SIGNED_MESSAGES).add(
        build_signed_messages(spark.read.schema(TASK_RUNS).parquet(args.runs))
    )


@commands.taking(option("--outbox", "folder of the outbox", required=True))
def deliver(spark: SparkSession, args: Namespace) -> Status:
    """Post an outbox's undelivered messages to the webhook in STATUS_WEBHOOK_URL."""
    if rejected_count := Outbox(spark, args.outbox, OK_MESSAGES).deliver(Webhook()):
        log.warning("%d messages were refused and stay in the outbox", rejected_count)
        return Status.WAITING
    return Status.DONE
