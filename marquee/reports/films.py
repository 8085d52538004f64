"""Reports on each film's theatrical run. Per-film window partitions are bounded by the number of calendar days."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    floor,
    lag,
    lit,
    log,
    max_by,
    nullif,
    posexplode,
    regr_slope,
    sort_array,
    struct,
    when,
)

from marquee.functions.labels import FILM_KEY
from marquee.functions.timekeys import key_to_date, day_key, day_number, month_key
from marquee.operators.film_days import daily_audience, film_days
from marquee.operators.skew import broadcast_period_summary


def _film_history_window() -> WindowSpec:
    return Window.partitionBy(FILM_KEY).orderBy("day")


def run_summaries(raw_df: DataFrame) -> DataFrame:
    """Return each film's latest title, date range, audience (total, peak and first week) and maximum screen count."""
    daily_df = daily_audience(
        raw_df, F.min("movie_nm").alias("title"), F.max("scrn_cnt").alias("screens")
    )
    day = col("day")
    with_age_df = daily_df.withColumn("day", day_number()).withColumn(
        "age", day - F.min(day).over(Window.partitionBy(FILM_KEY))
    )
    return with_age_df.groupBy(FILM_KEY).agg(
        max_by("title", when(col("title").isNotNull(), day)).alias("movie_nm"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count("*").cast("int").alias("days"),
        F.sum("audience").alias("audience"),
        F.max("audience").alias("peak_audience"),
        max_by("dt", struct("audience", -day)).alias("peak_dt"),
        F.sum(when(col("age") < 7, col("audience"))).alias("first_week_audience"),
        F.max("screens").alias("most_screens"),
    )


def running_totals(raw_df: DataFrame) -> DataFrame:
    """Return the cumulative audience, rolling 7-day audience and week-over-week change per film and day."""
    history_window = _film_history_window()
    return (
        daily_audience(raw_df)
        .withColumn("day", day_number())
        .select(
            "dt",
            FILM_KEY,
            "audience",
            F.sum("audience").over(history_window).alias("audience_to_date"),
            F.sum("audience")
            .over(history_window.rangeBetween(-6, 0))
            .alias("audience_7_days"),
            (
                col("audience")
                - F.sum("audience").over(history_window.rangeBetween(-7, -7))
            ).alias("week_change"),
        )
    )


def streaks(raw_df: DataFrame) -> DataFrame:
    """Find each film's streaks of consecutive chart days. Days that were never loaded do not break a streak."""
    sorted_days_df = (
        raw_df.select("dt").distinct().agg(sort_array(collect_list("dt")).alias("days"))
    )
    chart_days_df = sorted_days_df.select(posexplode("days").alias("day", "dt"))
    gap_days = col("day") - lag("day").over(_film_history_window()) - 1
    return (
        daily_audience(raw_df)
        .join(broadcast_period_summary(chart_days_df), "dt")
        .withColumn("away", gap_days)
        .withColumn(
            "streak_no",
            count_if(~col("away").eqNullSafe(0))
            .over(_film_history_window())
            .cast("int"),
        )
        .groupBy(FILM_KEY, "streak_no")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").cast("int").alias("days"),
            F.sum("audience").alias("audience"),
            F.max(nullif(col("away"), lit(0))).alias("days_away"),
        )
    )


def cohort_retention(raw_df: DataFrame) -> DataFrame:
    """Return film count, audience and retention by release month and weeks since release.

    Retention is relative to the cohort's first-week audience. Films released before the chart begins are
    excluded because their first weeks are unknown. Preview screenings are also excluded.
    """
    chart_start = (
        raw_df.select("dt").distinct().select(key_to_date(F.min("dt"))).scalar()
    )
    release_date = col("opening")
    weekly_df = (
        film_days(
            raw_df,
            F.max("audi_cnt").alias("audience"),
            F.min("open_dt").alias("opening"),
        )
        .withColumn("opening", F.min(release_date).over(Window.partitionBy(FILM_KEY)))
        .withColumn("age", datediff(key_to_date(), release_date))
        .filter(
            (release_date >= chart_start)
            & (col("age") >= 0)
            & col("audience").isNotNull()
        )
        .groupBy(
            FILM_KEY, "opening", floor(col("age") / 7).cast("int").alias("week_no")
        )
        .agg(F.sum("audience").alias("audience"))
        .groupBy(month_key(day_key(release_date)).alias("cohort"), "week_no")
        .agg(count("*").alias("films"), F.sum("audience").alias("audience"))
    )
    first_week_audience = when(
        (col("week_no") == 0) & (col("audience") > 0), col("audience")
    )
    return weekly_df.withColumn(
        "retention",
        col("audience") / F.max(first_week_audience).over(Window.partitionBy("cohort")),
    )


def decay_fits(raw_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit ``start_audience * daily_retention ** days`` to each film's daily audience by log-linear least squares."""
    points_df = daily_audience(raw_df).filter(col("audience") > 0)
    points_df = points_df.select(
        FILM_KEY, day_number().alias("x"), log("audience").alias("y")
    )
    slope = regr_slope("y", "x")
    fits_df = points_df.groupBy(FILM_KEY).agg(
        count("*").cast("int").alias("days"),
        exp(avg("y") - slope * (avg("x") - F.min("x"))).alias("start_audience"),
        exp(slope).alias("daily_retention"),
    )
    return fits_df.filter(col("days") >= min_days)
