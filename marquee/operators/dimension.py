"""The label dimension: one row per film with its known labels.

A *dated* dimension also records the day on which each label was first seen. These dates make merges
order-independent and idempotent, so late-arriving data and replays are safe.
"""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    lpad,
    when,
    zip_with,
)

from marquee.functions.labels import (
    FILM_KEY,
    LABEL_COLUMNS,
    LABELS,
    decode_day,
    decode_letter,
)
from marquee.operators.film_days import daily_labels, filter_with_film_code
from marquee.periods import in_periods
from marquee.schemas import DATED_LABELS

_DAY_COLUMNS = ("first_dt", *(label.since for label in LABELS))


def select_labels(chart: DataFrame) -> DataFrame:
    """Select the film code and label columns."""
    return chart.select(FILM_KEY, *LABEL_COLUMNS)


def stored_column_name(column: str) -> str:
    """Return the alias that distinguishes a dimension column from the incoming column in a join."""
    return f"stored_{column}"


def alias_stored_labels(dimension: DataFrame) -> DataFrame:
    """Rename a dimension's label columns with ``stored_column_name`` to avoid collisions in a join."""
    return dimension.withColumnsRenamed(
        {column: stored_column_name(column) for column in LABEL_COLUMNS}
    )


def _aggregate_earliest_labels(encoded_labels: list[Column]) -> list[Column]:
    return [
        column
        for label, encoded in zip(LABELS, encoded_labels, strict=True)
        for column in (
            decode_letter(F.min(encoded)).alias(label.column),
            decode_day(F.min(encoded)).alias(label.since),
        )
    ]


def _first_day(column: str) -> Column:
    return lpad(F.min(col(column).cast("int")).cast("string"), 8, "0").alias("first_dt")


def get_earliest_labels(chart: DataFrame, *period_cols: Column) -> DataFrame:
    """Build a dated dimension, optionally per period, from each label's minimum value on its earliest day."""
    by_film = filter_with_film_code(chart).groupBy(*period_cols, FILM_KEY)
    return by_film.agg(
        _first_day("dt"),
        *_aggregate_earliest_labels([label.claim() for label in LABELS]),
    )


def get_latest_labels(chart: DataFrame) -> DataFrame:
    """Return, per film, each label's minimum value on the latest day on which it is non-null."""
    latest_labels = [
        decode_letter(F.min(label.claim(newest_first=True))).alias(label.column)
        for label in LABELS
    ]
    return filter_with_film_code(chart).groupBy(FILM_KEY).agg(*latest_labels)


def to_dated_dimension(labels: DataFrame) -> DataFrame:
    """Convert an undated dimension to a dated one whose values are treated as older than any chart day."""
    return select_labels(labels).to(DATED_LABELS)


def merge_chart_labels(dimension: DataFrame, chart: DataFrame) -> DataFrame:
    """Merge the labels from ``chart`` into a dated dimension. Handles new, late-arriving and replayed days."""
    day_columns = dict.fromkeys(_DAY_COLUMNS, col("dt"))
    combined = dimension.unionByName(
        filter_with_film_code(chart).withColumns(day_columns).select(DATED_LABELS.names)
    )
    encoded_labels = [label.claim(label.since) for label in LABELS]
    return combined.groupBy(FILM_KEY).agg(
        _first_day("first_dt"), *_aggregate_earliest_labels(encoded_labels)
    )


def retract_days(dimension: DataFrame, days: Collection[str]) -> DataFrame:
    """Null out the values of a dated dimension that were first seen on ``days``. No rows are removed."""
    day_col_by_name = {name: name for name in _DAY_COLUMNS} | {
        label.column: label.since for label in LABELS
    }
    return dimension.withColumns(
        {
            name: when(in_periods(days, day_col), None).otherwise(col(name))
            for name, day_col in day_col_by_name.items()
        }
    )


def find_regressed_films(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the codes of films with a first-seen date in ``before`` that is later or null in ``after``."""
    days = array(*_DAY_COLUMNS)
    old = before.select(FILM_KEY, days.alias("old"))
    new = after.select(FILM_KEY, days.alias("new"))
    preserved_flags = zip_with(
        "old",
        "new",
        lambda old_day, new_day: old_day.isNull()
        | (new_day.isNotNull() & (new_day <= old_day)),
    )
    return (
        old.join(new, FILM_KEY)
        .filter(array_contains(preserved_flags, False))
        .select(FILM_KEY)
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    prefer: Literal["stored", "incoming"] = "stored",
) -> DataFrame:
    """Merge two dimensions label by label. ``prefer`` resolves conflicts; a null never overwrites a value.

    ``change`` holds each film's change type: ``inserted``, ``corrected``, ``filled`` or ``unchanged``.
    """
    if prefer not in ("stored", "incoming"):
        raise ValueError(f"prefer is 'stored' or 'incoming', not {prefer!r}")
    merged_labels = []
    is_corrected = lit(False)
    is_filled = lit(False)
    for column in LABEL_COLUMNS:
        old = col(stored_column_name(column))
        new = col(column)
        value = coalesce(old, new) if prefer == "stored" else coalesce(new, old)
        merged_labels.append(value.alias(column))
        is_corrected |= old != value
        is_filled |= old.isNull() & value.isNotNull()
    change = (
        when(col("_stored").isNull(), "inserted")
        .when(is_corrected, "corrected")
        .when(is_filled, "filled")
    )
    before = alias_stored_labels(select_labels(stored)).withColumn("_stored", lit(True))
    joined = before.join(select_labels(incoming), FILM_KEY, "full")
    return joined.select(
        FILM_KEY, *merged_labels, change.otherwise("unchanged").alias("change")
    )


def diff_dimensions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the films that differ between two dimension versions, with old and new labels and the ``change`` type.

    The type is ``inserted``, ``removed``, ``corrected`` if a known label changed or became null, or else ``filled``.
    """
    old_names = {label.column: f"old_{label.short}" for label in LABELS}
    before = (
        select_labels(old).withColumnsRenamed(old_names).withColumn("_old", lit(True))
    )
    joined = before.join(
        select_labels(new).withColumn("_new", lit(True)), FILM_KEY, "full"
    )
    has_changes = lit(False)
    is_corrected = lit(False)
    for column, old_column in old_names.items():
        label_changed = ~col(old_column).eqNullSafe(col(column))
        has_changes |= label_changed
        is_corrected |= label_changed & col(old_column).isNotNull()
    change = when(col("_old").isNull(), "inserted").when(
        col("_new").isNull(), "removed"
    )
    change = change.when(is_corrected, "corrected").when(has_changes, "filled")
    return joined.select(
        FILM_KEY, change.alias("change"), *old_names.values(), *old_names
    ).filter(col("change").isNotNull())


def unpivot_labels(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per non-null label, with ``id_cols``, ``label`` and ``label_value``."""
    unpivoted = df.unpivot(list(id_cols), list(LABEL_COLUMNS), "label", "label_value")
    return unpivoted.filter(col("label_value").isNotNull())


def build_label_history(chart: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each film's labels, with validity periods ``[valid_from, valid_to)``.

    Days without a value neither end a period nor count towards its ``days``.
    """
    label_window = Window.partitionBy(FILM_KEY, "label").orderBy("dt")
    label_changed = ~col("label_value").eqNullSafe(
        lag("label_value").over(label_window)
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(FILM_KEY, "label").orderBy("period")
    )
    return (
        unpivot_labels(daily_labels(chart), FILM_KEY, "dt")
        .withColumn("turned", label_changed.cast("int"))
        .withColumn("period", F.sum("turned").over(label_window))
        .groupBy(FILM_KEY, "label", "period", "label_value")
        .agg(F.min("dt").alias("valid_from"), count("*").alias("days"))
        .select(
            FILM_KEY,
            "label",
            "valid_from",
            next_start.alias("valid_to"),
            "label_value",
            "days",
        )
    )
