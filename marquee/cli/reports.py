"""Commands for reports, summaries and models."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from marquee.cli.options import (
    OPTIONAL_DAY_RANGE_OPTIONS,
    OUT_OPTION,
    STORE_OPTIONS,
    CommandGroup,
    Status,
    get_requested_days,
    split_days_by_completion,
    open_store,
    option,
    report_pending_periods,
)
from marquee.models import forecast, labels, shapes
from marquee.periods import day_range
from marquee.plans.sketches import store_film_sketches
from marquee.queries.catalog import QUERIES
from marquee.store.markers import INGEST
from marquee.store.snapshots import SnapshotTable

commands = CommandGroup()

_HOLD_OUT_OPTION = option(
    "--hold-out-from", "first day that is not learned from", required=True
)


def _read_ingested_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    store = open_store(spark, args)
    return store.raw.read(store.markers.progress().done(INGEST))


@commands.taking(*OPTIONAL_DAY_RANGE_OPTIONS, *STORE_OPTIONS, OUT_OPTION)
def sketch(spark: SparkSession, args: Namespace) -> Status:
    """Write daily sketches for approximate distinct film counts."""
    store = open_store(spark, args)
    ingested_days, pending_days = split_days_by_completion(
        store, INGEST, get_requested_days(args)
    )
    store_film_sketches(store.raw.read(ingested_days), args.out, ingested_days)
    return report_pending_periods(pending_days, "a complete raw chart")


@commands.taking(*STORE_OPTIONS, _HOLD_OUT_OPTION, OUT_OPTION)
def suggest_labels(spark: SparkSession, args: Namespace) -> None:
    """Train both label classifiers on box-office figures; save the models, error metrics and per-film suggestions."""
    (holdout_start,) = day_range(args.hold_out_from)
    suggestions_df, _ = labels.suggest_labels(
        _read_ingested_rows(spark, args), args.out, holdout_start
    )
    suggestions_df.write.parquet(f"{args.out}/suggestions")


@commands.taking(*STORE_OPTIONS, _HOLD_OUT_OPTION, OUT_OPTION)
def train_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train a next-day audience forecast model; save the model, its error metrics and its holdout forecasts."""
    (holdout_start,) = day_range(args.hold_out_from)
    forecasts_df, _ = forecast.forecast_next_day(
        _read_ingested_rows(spark, args), args.out, holdout_start
    )
    forecasts_df.write.parquet(f"{args.out}/forecasts")


@commands.taking(
    option("day", "day to forecast"),
    *STORE_OPTIONS,
    option("--model", "folder that train-forecast wrote", required=True),
    OUT_OPTION,
)
def forecast_day(spark: SparkSession, args: Namespace) -> None:
    """Forecast a day's audience for each film that was showing the previous day."""
    (day,) = day_range(args.day)
    features_df = forecast.build_upcoming_cases(_read_ingested_rows(spark, args), day)
    forecast.score_cases(features_df, args.model).drop("audience").write.parquet(
        args.out
    )


@commands.taking(*STORE_OPTIONS, OUT_OPTION)
def cluster_runs(spark: SparkSession, args: Namespace) -> None:
    """Cluster films by their first-week curve; save the centroids and cluster assignments."""
    centroids_table = SnapshotTable(spark, f"{args.out}/centres", shapes.CENTRES_SCHEMA)
    shapes.cluster_shapes(
        _read_ingested_rows(spark, args), centroids_table
    ).write.parquet(f"{args.out}/films")


@commands.taking(
    option("name", f"one of: {', '.join(QUERIES)}", choices=QUERIES, metavar="NAME"),
    option(
        "--data", "folder with the input tables, each as <name>.parquet", required=True
    ),
    option(
        "--out", "new folder for the result; without it, the first rows are printed"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or model on a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()
