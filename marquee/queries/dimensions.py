"""Queries that build, upsert and version the film dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from marquee.functions.labels import LABELS
from marquee.operators import dimension
from marquee.plans.dimension import (
    diff_versions,
    update_dimension,
    merge_labels,
    publish_by_month,
    rebuild,
)
from marquee.queries.charts import build_enriched_store
from marquee.schemas import DATED_LABELS, FILM_LABELS
from marquee.sources.tables import read_table
from marquee.store.scratch import new_scratch_path
from marquee.store.snapshots import SnapshotTable


def _publish_snapshot(rows: DataFrame) -> SnapshotTable:
    table = SnapshotTable(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "dimension"), rows.schema
    )
    table.publish(rows)
    return table


def select_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the film code and labels from the raw chart, the only columns the dimension needs."""
    return dimension.select_labels(read_table(spark, data_dir, "chart_raw"))


def dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from the full chart, including the date each label was first seen."""
    table = SnapshotTable(spark, new_scratch_path(spark, "dimension"), DATED_LABELS)
    rebuild(read_table(spark, data_dir, "chart_raw"), table)
    return table.read()


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert chart labels into the stored dimension, inserting new films and filling null labels."""
    table = _publish_snapshot(read_table(spark, data_dir, "movie_labels"))
    return merge_labels(read_table(spark, data_dir, "chart_raw"), table)


def dimension_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the chart's latest labels into the stored dimension, overwriting existing values."""
    table = _publish_snapshot(read_table(spark, data_dir, "movie_labels"))
    return merge_labels(
        read_table(spark, data_dir, "chart_raw"), table, newest_wins=True
    )


def maintain_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the film dimension from the first enriched day, then load the remaining days incrementally."""
    store = build_enriched_store(spark, data_dir)
    days = store.enriched.periods()
    update_dimension(store.enriched, store.films, days[:1])
    update_dimension(store.enriched, store.films, days[1:])
    return store.films.read()


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that differ between the stored dimension and a version rebuilt from the chart alone."""
    table = _publish_snapshot(read_table(spark, data_dir, "movie_labels"))
    rebuild(read_table(spark, data_dir, "chart_raw"), table)
    return diff_versions(table, *table.versions())


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each film's label values (SCD Type 2)."""
    return _publish_snapshot(
        dimension.build_label_history(read_table(spark, data_dir, "chart_raw"))
    ).read()


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored dimension and read back its latest snapshot."""
    return _publish_snapshot(read_table(spark, data_dir, "movie_labels")).read()


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an upsert of the dimension as a new snapshot of the same table and return both versions."""
    table = _publish_snapshot(read_table(spark, data_dir, "movie_labels"))
    table.publish(
        dimension.upsert(
            table.read(),
            dimension.get_earliest_labels(read_table(spark, data_dir, "chart_raw")),
        )
    )
    return table.history()


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly snapshots of the dimension and count the films and non-null labels in each."""
    table = SnapshotTable(spark, new_scratch_path(spark, "versions"), FILM_LABELS)
    month_versions = publish_by_month(read_table(spark, data_dir, "chart_raw"), table)
    counts = table.history().groupBy("version")
    counts = counts.agg(
        count("*").alias("films"),
        *(count(label.column).alias(f"{label.short}_known") for label in LABELS),
        *(
            count_if(col(label.column) == label.yes).alias(
                f"{label.short}_{label.yes.lower()}"
            )
            for label in LABELS
        ),
    )
    return month_versions.join(counts, "version", "left").drop("version").fillna(0)
