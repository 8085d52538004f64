"""Fill missing chart labels from known film labels, without adding or dropping rows."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, when

from marquee.functions.labels import (
    FILM_KEY,
    LABEL_COLUMNS,
    LABELS,
    Label,
    decode_day,
    decode_letter,
)
from marquee.operators.dimension import (
    alias_stored_labels,
    select_labels,
    stored_column_name,
)
from marquee.operators.film_days import daily_labels
from marquee.operators.skew import lookup

Precedence = Literal["chart", "dimension"]


def with_stored_labels(chart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join the dimension's labels to the chart as extra columns for ``resolve_label``."""
    return lookup(chart, alias_stored_labels(select_labels(dimension)), [FILM_KEY])


def resolve_label(label: Label, prefer: Precedence = "chart") -> Column:
    """Coalesce the chart and dimension values of a label, giving precedence to ``prefer``."""
    if prefer not in ("chart", "dimension"):
        raise ValueError(f"prefer is 'chart' or 'dimension', not {prefer!r}")
    chart_col = label.column
    stored_col = stored_column_name(label.column)
    return (
        coalesce(chart_col, stored_col)
        if prefer == "chart"
        else coalesce(stored_col, chart_col)
    )


def fill_from_dimension(
    chart: DataFrame, dimension: DataFrame, prefer: Precedence = "chart"
) -> DataFrame:
    """Fill the chart's labels from ``dimension``, ignoring their effective dates."""
    resolved = {label.column: resolve_label(label, prefer) for label in LABELS}
    return (
        with_stored_labels(chart, dimension).withColumns(resolved).select(chart.columns)
    )


def _nest_dimension_labels(dimension: DataFrame, name: str) -> DataFrame:
    """Nest each film's labels and their effective dates in a struct column called ``name``."""
    return dimension.select(
        FILM_KEY, struct(*LABEL_COLUMNS, *(label.since for label in LABELS)).alias(name)
    )


def _label_as_of(label: Label, struct_col: str) -> Column:
    since = col(struct_col)[label.since]
    return coalesce(
        label.column,
        when(since.isNull() | (since <= col("dt")), col(struct_col)[label.column]),
    )


def _has_missing_label() -> Column:
    return reduce(or_, (col(column).isNull() for column in LABEL_COLUMNS))


def fill_as_of(chart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fill missing labels with a point-in-time lookup in a dated dimension, as of each row's date.

    A single join gives the same result as updating the dimension and enriching one day at a time. Fully labelled
    rows bypass the join, so they are not shuffled when the dimension is too large to broadcast.
    """
    joined = lookup(
        chart.filter(_has_missing_label()),
        _nest_dimension_labels(dimension, "_entry"),
        [FILM_KEY],
    )
    filled = joined.withColumns(
        {label.column: _label_as_of(label, "_entry") for label in LABELS}
    ).drop("_entry")
    return filled.unionByName(chart.filter(~_has_missing_label()))


def find_restatements(
    chart: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the film-days whose ``fill_as_of`` labels differ between the ``before`` and ``after`` dimensions.

    Each row includes both the old labels (``old_multi``, ``old_nation``) and the new ones.
    """
    versions = _nest_dimension_labels(after, "_after").join(
        _nest_dimension_labels(before, "_before"), FILM_KEY, "left"
    )
    changed = versions.filter(~col("_after").eqNullSafe(col("_before")))
    joined = lookup(
        chart.filter(_has_missing_label()).select("dt", FILM_KEY, *LABEL_COLUMNS),
        changed,
        [FILM_KEY],
    )
    old = [
        _label_as_of(label, "_before").alias(f"old_{label.short}") for label in LABELS
    ]
    new = [_label_as_of(label, "_after").alias(label.column) for label in LABELS]
    return (
        joined.filter(array(*old) != array(*new))
        .select("dt", FILM_KEY, *old, *new)
        .distinct()
    )


def backfill_labels(chart: DataFrame) -> DataFrame:
    """Return labels and their source dates per film-day, filling nulls with the film's earliest value to date."""
    window = (
        Window.partitionBy(FILM_KEY)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = []
    for label in LABELS:
        encoded = coalesce(label.claim(), F.min(label.claim()).over(window))
        columns += [
            decode_letter(encoded).alias(label.column),
            decode_day(encoded).alias(f"{label.short}_from"),
        ]
    return daily_labels(chart).select("dt", FILM_KEY, *columns)
