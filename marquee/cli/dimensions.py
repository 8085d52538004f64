"""Commands that publish dimension tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from marquee.cli.options import (
    DAY_RANGE_OPTIONS,
    OPTIONAL_DAY_RANGE_OPTIONS,
    OUT_OPTION,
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
from marquee.plans import dimension as jobs
from marquee.schemas import FILM_LABELS
from marquee.store.charts import ChartStore
from marquee.store.markers import ENRICH, MERGE
from marquee.store.snapshots import SnapshotTable

commands = CommandGroup()

_DIMENSION_OPTION = option(
    "--dimension", "folder of the film dimension; by default the store's own"
)
_MODE_OPTION = option(
    "--mode",
    "by default create if there is no dimension yet, else append",
    choices=["create", "append"],
)


def _open_film_dimension(
    spark: SparkSession, args: Namespace, store: ChartStore
) -> SnapshotTable:
    return (
        SnapshotTable(spark, args.dimension, FILM_LABELS)
        if args.dimension
        else store.films
    )


@commands.taking(*DAY_RANGE_OPTIONS, *STORE_OPTIONS, _MODE_OPTION, _DIMENSION_OPTION)
def dimension(spark: SparkSession, args: Namespace) -> Status:
    """Create the film dimension from enriched days, or append them to it."""
    store = open_store(spark, args)
    enriched_days, pending_days = split_days_by_completion(
        store, ENRICH, get_requested_days(args)
    )
    if enriched_days:
        jobs.update_dimension(
            store.enriched,
            _open_film_dimension(spark, args, store),
            enriched_days,
            args.mode,
        )
    return report_pending_periods(pending_days, "enrichment")


@commands.taking(
    *OPTIONAL_DAY_RANGE_OPTIONS,
    *STORE_OPTIONS,
    _DIMENSION_OPTION,
    option("--newest-wins", "also correct stored labels", action="store_true"),
)
def merge_labels(spark: SparkSession, args: Namespace) -> Status:
    """Upsert the feed's labels from merged days into the film dimension."""
    store = open_store(spark, args)
    merged_days, pending_days = split_days_by_completion(
        store, MERGE, get_requested_days(args)
    )
    if merged_days:
        films_df = jobs.merge_labels(
            store.merged.read(merged_days),
            _open_film_dimension(spark, args, store),
            args.newest_wins,
        )
        films_df.groupBy("change").count().show()
    return report_pending_periods(pending_days, "the merge")


@commands.taking(*STORE_OPTIONS, SEED_LABELS_OPTION)
def rebuild_labels(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the label dimension from all merged days, for example to use different seed labels."""
    store = open_store(spark, args)
    merged_days, _ = split_days_by_completion(store, MERGE, None)
    jobs.rebuild(
        store.merged.read(merged_days), store.labels, read_seed_labels(spark, args)
    )


@commands.taking(
    option("old", "the version to compare from", type=int),
    option(
        "new", "the version to compare with; by default the latest", type=int, nargs="?"
    ),
    *STORE_OPTIONS,
    _DIMENSION_OPTION,
    OUT_OPTION,
)
def dimension_changes(spark: SparkSession, args: Namespace) -> None:
    """List the films that were inserted, filled, corrected or removed between two versions of the film dimension."""
    jobs.diff_versions(
        _open_film_dimension(spark, args, open_store(spark, args)), args.old, args.new
    ).write.parquet(args.out)
