"""Reports on load status, missing data and the changes a reload would make."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_filter,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    transform,
    trim,
    when,
)

from marquee.functions.labels import FILM_KEY
from marquee.functions.slices import SLICES
from marquee.functions.timekeys import WAIT_SECONDS, key_to_date, day_key, due_at
from marquee.operators.film_days import film_days
from marquee.operators.skew import broadcast_period_summary
from marquee.periods import in_periods
from marquee.schemas import STRING, schema_of
from marquee.session import create_local_df
from marquee.sources.responses import (
    FIELD_MAPPING,
    compute_daily_completeness,
    is_usable,
    to_landed_chart,
    latest_usable_responses,
)
from marquee.store.markers import ENRICH, MERGE, start_marker_name
from marquee.store.scratch import keep

_BASELINE_WEEKS = 4


def backfill_plan(raw_df: DataFrame, days: Collection[str]) -> DataFrame:
    """Return the backfill action for each of ``days``: ``load`` if empty, ``reload`` if a slice is missing, else ``keep``."""
    calendar = create_local_df(
        raw_df.sparkSession, schema_of(dt=STRING), [(day,) for day in days]
    )
    slice_counts = raw_df.filter(in_periods(days)).groupBy("dt", "slice_name").count()
    daily_counts = slice_counts.groupBy("dt").agg(
        F.sum("count").alias("row_count"), count("*").cast("int").alias("slices")
    )
    action = (
        when(col("slices") == 0, "load")
        .when(col("slices") < len(SLICES), "reload")
        .otherwise("keep")
    )
    return (
        calendar.join(daily_counts, "dt", "left")
        .fillna(0)
        .withColumns({"action": action, "due_at": due_at()})
    )


def day_status(raw_df: DataFrame, markers: DataFrame) -> DataFrame:
    """Return each day's processing status and the number of rows visible to or withheld from consumers.

    A day is ``waiting`` for its merge, ``pending`` enrichment, ``stale`` if merged again after enrichment, or ``done``.
    A completion marker is ignored while its day is being rewritten.
    """

    def get_marker_time(dataset: str) -> Column:
        return when(col("dataset") == dataset, col("done_at"))

    def get_completion_time(dataset: str) -> Column:
        completed_at = F.max(get_marker_time(dataset))
        return when(
            F.max(get_marker_time(start_marker_name(dataset))) > completed_at, None
        ).otherwise(completed_at)

    marker_times = markers.groupBy("dt").agg(
        F.min(get_marker_time(MERGE)).alias("first_merged_at"),
        get_completion_time(MERGE).alias("merged_at"),
        get_completion_time(ENRICH).alias("enriched_at"),
    )
    is_waiting = col("merged_at").isNull()
    row_count = coalesce("count", lit(0))
    status = (
        when(is_waiting, "waiting")
        .when(col("enriched_at").isNull(), "pending")
        .when(col("enriched_at") < col("merged_at"), "stale")
        .otherwise("done")
    )
    return marker_times.join(raw_df.groupBy("dt").count(), "dt", "full").select(
        "dt",
        status.alias("status"),
        "merged_at",
        "enriched_at",
        when(is_waiting, 0).otherwise(row_count).alias("visible_rows"),
        when(is_waiting, row_count).otherwise(0).alias("held_rows"),
        (is_waiting | (col("first_merged_at") > due_at("dt", WAIT_SECONDS))).alias(
            "timed_out"
        ),
    )


def check_volumes(raw_df: DataFrame) -> DataFrame:
    """Compare each slice's daily row count with its median for the same weekday over the previous four weeks.

    A count below half the median is ``low`` and one above twice the median is ``high``. Days without rows count as 0.
    """
    counts = raw_df.groupBy("dt", "slice_name").agg(count("*").alias("row_count"))
    date_spine = (
        counts.agg(
            sequence(key_to_date(F.min("dt")), key_to_date(F.max("dt"))).alias("days"),
            collect_set("slice_name").alias("slices"),
        )
        .select(posexplode("days").alias("age", "day"), "slices")
        .select(
            "age", day_key("day").alias("dt"), explode("slices").alias("slice_name")
        )
    )
    slice_window = Window.partitionBy("slice_name").orderBy("age")
    prior_counts = sort_array(
        array(
            *(
                lag("row_count", 7 * (n + 1)).over(slice_window)
                for n in range(_BASELINE_WEEKS)
            )
        )
    )
    row_count = col("row_count")
    baseline = col("usual")
    volume_status = (
        when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(counts, ["dt", "slice_name"], "left")
        .fillna(0)
        .withColumn("earlier", prior_counts)
        .filter(col("age") >= 7 * _BASELINE_WEEKS)
        .withColumn("usual", (col("earlier")[1] + col("earlier")[2]) / 2)
        .select(
            "dt", "slice_name", "row_count", "usual", volume_status.alias("verdict")
        )
    )


def profile_fields(screened_df: DataFrame) -> DataFrame:
    """Count, per day and field, the records where it is present, blank or missing, to reveal schema drift in the feed."""
    records = screened_df.filter(is_usable()).select(
        "dt", explode("records").alias("record")
    )
    fields = records.select(
        "dt", posexplode_outer("record").alias("position", "field", "text")
    )
    # Each record has exactly one row at position 0, or one with a null position if it is empty. Counting these gives
    # the daily record count without a second pass over the response bodies.
    field_counts = keep(
        fields.groupBy("dt", "field").agg(
            count("*").alias("present"),
            count_if(coalesce(trim("text"), lit("")) == "").alias("blank"),
            count_if(coalesce("position", lit(0)) == 0).alias("leading"),
        )
    )
    daily_counts = field_counts.groupBy("dt").agg(F.sum("leading").alias("records"))
    missing_count = col("records") - col("present")
    is_expected = col("field").isin(*FIELD_MAPPING.values())
    profile = field_counts.filter(col("field").isNotNull()).join(
        broadcast_period_summary(daily_counts), "dt"
    )
    return profile.select(
        "dt",
        "field",
        "present",
        "blank",
        missing_count.alias("missing"),
        is_expected.alias("expected"),
    )


def reload_changes(raw_df: DataFrame, screened_df: DataFrame) -> DataFrame:
    """Return the film-days that would be added, removed or revised by reloading the complete days in ``screened_df``."""
    # Parse the response bodies once and keep only the two fields being compared.
    compared_fields = [FIELD_MAPPING[FILM_KEY], FIELD_MAPPING["audi_cnt"]]
    records = transform(
        "records",
        lambda record: map_filter(record, lambda field, _: field.isin(compared_fields)),
    )
    screened_df = keep(screened_df.drop("body").withColumn("records", records))
    complete_days = broadcast_period_summary(
        compute_daily_completeness(screened_df).filter("complete").select("dt")
    )
    old_df, new_df = (
        chart.select("dt", FILM_KEY, "audi_cnt", lit(is_new).alias("is_new"))
        for chart, is_new in (
            (raw_df, False),
            (to_landed_chart(latest_usable_responses(screened_df)), True),
        )
    )
    is_new = col("is_new")
    comparison = film_days(
        old_df.unionByName(new_df).join(complete_days, "dt", "left_semi"),
        bool_and(is_new).alias("only_new"),
        bool_and(~is_new).alias("only_old"),
        F.max(when(~is_new, col("audi_cnt"))).alias("old_audience"),
        F.max(when(is_new, col("audi_cnt"))).alias("new_audience"),
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~col("old_audience").eqNullSafe(col("new_audience")), "revised")
    )
    changes = comparison.select(
        "dt", FILM_KEY, change_type.alias("change"), "old_audience", "new_audience"
    )
    return changes.filter(col("change").isNotNull())
