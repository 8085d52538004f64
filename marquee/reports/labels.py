"""Reports that reconcile films and their labels across the slices and the dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS, LABELS, Label
from marquee.functions.slices import SLICES
from marquee.operators.dimension import (
    alias_stored_labels,
    unpivot_labels,
    stored_column_name,
)
from marquee.operators.film_days import film_days, filter_with_film_code

_SOURCES = ("same_day", "stored", "earlier_day", "unfilled")


def reconcile_slices(raw_df: DataFrame) -> DataFrame:
    """Count, per day, films missing from slices, listed under both values of a label, or with conflicting audience counts."""
    films = film_days(
        raw_df,
        *(
            bool_or(col("slice_name") == chart_slice.name).alias(
                f"in_{chart_slice.name}"
            )
            for chart_slice in SLICES
        ),
        (F.min("audi_cnt") != F.max("audi_cnt")).alias("differs"),
    )
    label_metrics = []
    for label in LABELS:
        in_first_slice, in_second_slice = (
            col(f"in_{chart_slice.name}")
            for chart_slice in SLICES
            if label.column in chart_slice.labels
        )
        label_metrics.append(
            count_if(~in_first_slice & ~in_second_slice).alias(f"no_{label.short}")
        )
        label_metrics.append(
            count_if(in_first_slice & in_second_slice).alias(f"both_{label.short}")
        )
    return films.groupBy("dt").agg(
        count("*").alias("films"),
        count_if(~col("in_all")).alias("not_in_all"),
        *label_metrics,
        count_if("differs").alias("count_differs"),
    )


def find_label_conflicts(raw_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each film's conflicting label values, with the days each was seen and whether it is in the dimension."""
    observations = (
        filter_with_film_code(raw_df)
        .select(FILM_KEY, "dt", *LABEL_COLUMNS)
        .unionByName(dimension, allowMissingColumns=True)
    )
    label_values = (
        unpivot_labels(observations, FILM_KEY, "dt")
        .distinct()
        .groupBy(FILM_KEY, "label", "label_value")
        .agg(
            count("dt").alias("days"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            bool_or(col("dt").isNull()).alias("stored"),
        )
    )
    value_count = count("*").over(Window.partitionBy(FILM_KEY, "label"))
    return (
        label_values.withColumn("rivals", value_count)
        .filter(col("rivals") > 1)
        .drop("rivals")
    )


def _fill_source(label: Label) -> Column:
    non_null_count = col(f"own_{label.short}")
    prior_days_window = (
        Window.partitionBy(FILM_KEY)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        when(col(FILM_KEY).isNull(), "unfilled")
        .when(non_null_count > 0, "same_day")
        .when(col(stored_column_name(label.column)).isNotNull(), "stored")
        .when(F.sum(non_null_count).over(prior_days_window) > 0, "earlier_day")
        .otherwise("unfilled")
    )


def count_label_sources(raw_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count rows per day and label by the first source that provides the label's value.

    In order of precedence, the sources are the row's ``own`` slice, another slice of the ``same_day``, the ``stored``
    dimension and an ``earlier_day``. All nulls for one film and day share a source, so rows are aggregated before
    the source is resolved.
    """
    film_day_counts = raw_df.groupBy("dt", FILM_KEY).agg(
        count("*").alias("rows"),
        *(count(label.column).alias(f"own_{label.short}") for label in LABELS),
    )
    label_structs = [
        struct(
            lit(label.column).alias("label"),
            col(f"own_{label.short}").alias("own"),
            _fill_source(label).alias("source"),
        )
        for label in LABELS
    ]
    with_sources = film_day_counts.join(
        alias_stored_labels(dimension), FILM_KEY, "left"
    ).withColumn("labels", array(*label_structs))
    null_count = col("rows") - col("own")
    return (
        with_sources.select("dt", "rows", inline("labels"))
        .groupBy("dt", "label")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("own").alias("own"),
            *(
                F.sum(when(col("source") == source, null_count).otherwise(0)).alias(
                    source
                )
                for source in _SOURCES
            ),
        )
    )
