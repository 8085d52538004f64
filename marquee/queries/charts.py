"""Queries for the merged chart, the enriched chart and the individual merge steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS, LABELS
from marquee.operators import merge
from marquee.operators.enrich import backfill_labels, resolve_label, with_stored_labels
from marquee.operators.film_days import daily_labels
from marquee.periods import in_periods
from marquee.plans import chart_load
from marquee.plans.backfill import audit_backfill, backfill, publish_landed, reload_days
from marquee.plans.enrichment import (
    add_late_days,
    make_day_reader,
    enrich,
    enrich_released_days,
    split_days_by_lateness,
)
from marquee.queries import CHART_YEAR
from marquee.sources.tables import read_table
from marquee.store.charts import ChartStore
from marquee.store.markers import MERGE, MarkerSnapshot
from marquee.store.partitioned import PartitionedTable
from marquee.store.scratch import ScratchSpace, keep, new_scratch_path


def merged_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's five slices into one ranked chart without writing it."""
    return merge.merge_slices(read_table(spark, data_dir, "chart_raw"))


def merge_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's five slices into one ranked chart, write it partitioned by day, and mark the days done."""
    store = ChartStore.at(spark, new_scratch_path(spark, "merge"))
    chart_load.merge(read_table(spark, data_dir, "chart_raw"), store)
    return store.merged.read()


def daily_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed responses and return the merged chart for the year's complete days."""
    store = ChartStore.at(spark, new_scratch_path(spark, "daily"))
    chart_load.load_days(
        read_table(spark, data_dir, "chart_responses"), store, CHART_YEAR
    )
    return store.merged.read()


def build_enriched_store(spark: SparkSession, data_dir: str) -> ChartStore:
    """Create a store and enrich the year's days that have a merge marker, using the stored labels as the seed."""
    store = ChartStore.at(spark, new_scratch_path(spark, "enrich"))
    markers = read_table(spark, data_dir, "done_markers")
    labels = read_table(spark, data_dir, "movie_labels")
    raw = read_table(spark, data_dir, "chart_raw").filter(
        in_periods(MarkerSnapshot(markers).done(MERGE) & set(CHART_YEAR))
    )
    with ScratchSpace(spark) as scratch:
        enrich(
            make_day_reader(scratch.keep(merge.merge_slices(raw))),
            markers,
            store,
            CHART_YEAR,
            labels,
        )
    return store


def enrich_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows for days that have a merge marker, with labels filled as of each day."""
    return build_enriched_store(spark, data_dir).enriched.read()


def chart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year, from feed responses to the film dimension, and return each stage's daily row counts."""
    store = ChartStore.at(spark, new_scratch_path(spark, "backfill"))
    responses = read_table(spark, data_dir, "chart_responses")
    labels = read_table(spark, data_dir, "movie_labels")
    return audit_backfill(store, backfill(responses, store, CHART_YEAR, labels))


def restate_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the days with complete feed responses and return the full enriched chart with a ``reloaded`` flag."""
    store = ChartStore.at(spark, new_scratch_path(spark, "restate"))
    labels = read_table(spark, data_dir, "movie_labels")
    publish_landed(
        store,
        chart_load.import_raw_chart(read_table(spark, data_dir, "chart_raw"), store),
        labels,
    )
    report = reload_days(
        read_table(spark, data_dir, "chart_responses"), store, CHART_YEAR, labels
    )
    return store.enriched.read().withColumn("reloaded", in_periods(report.complete))


def late_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich on-time days, then late-arriving days, and return the film-days ``added`` or ``restated`` as a result."""
    film_days = keep(daily_labels(read_table(spark, data_dir, "chart_raw")))
    root = new_scratch_path(spark, "late-days")
    enriched_table = PartitionedTable(spark, f"{root}/film_days", film_days.schema)
    store = replace(ChartStore.at(spark, root), enriched=enriched_table)
    read_days = make_day_reader(film_days)
    on_time_days, late_days = split_days_by_lateness(
        read_table(spark, data_dir, "done_markers")
    )
    labels = read_table(spark, data_dir, "movie_labels")
    enrich_released_days(read_days, store, on_time_days, labels)
    return add_late_days(read_days, store, late_days, labels)


def enrich_from_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each raw row's labels from the stored dimension, with both chart-first and dimension-first precedence."""
    chart = read_table(spark, data_dir, "chart_raw").select(
        "dt", "slice_name", FILM_KEY, "audi_cnt", *LABEL_COLUMNS
    )
    return with_stored_labels(
        chart, read_table(spark, data_dir, "movie_labels")
    ).select(
        *chart.drop(*LABEL_COLUMNS).columns,
        *(resolve_label(label, "chart").alias(label.column) for label in LABELS),
        *(
            resolve_label(label, "dimension").alias(f"{label.short}_by_dimension")
            for label in LABELS
        ),
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time labels for each film-day, with the source day of each label."""
    return backfill_labels(read_table(spark, data_dir, "chart_raw"))


def slice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film-days matching each of the feed's five filters."""
    return merge.explode_slices(
        daily_labels(
            read_table(spark, data_dir, "chart_raw"),
            F.max("audi_cnt").alias("audi_cnt"),
        )
    )


def fill_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null labels in the raw chart from other rows for the same film and day."""
    return merge.propagate_labels(read_table(spark, data_dir, "chart_raw"))


def drop_slice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the slice-specific columns from the raw chart."""
    return merge.drop_slice_columns(read_table(spark, data_dir, "chart_raw"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw chart after dropping the slice-specific columns. Nulls compare as equal."""
    return drop_slice_columns(spark, data_dir).distinct()
