"""Reports on the raw lines of the page-view dumps."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    lit,
    split_part,
    translate,
    trim,
    try_divide,
    when,
)

from marquee.functions.labels import FILM_KEY
from marquee.functions.timekeys import (
    day_key,
    day_number,
    hourly_timestamps,
    utc_day_number,
)
from marquee.operators.film_days import daily_audience
from marquee.operators.ranking import get_top_n_per_group
from marquee.operators.skew import salted_left_join
from marquee.periods import within_days, in_periods
from marquee.schemas import STRING, schema_of
from marquee.session import create_local_df
from marquee.sources.dumps import is_well_formed, page_views
from marquee.store.scratch import keep


def _daily_title_views(lines: DataFrame) -> DataFrame:
    by_title = page_views(lines).groupBy(
        "title", utc_day_number("dump_hour").alias("day")
    )
    return by_title.agg(F.sum("views").alias("views"))


def audit_hours(lines: DataFrame, days: Collection[str]) -> DataFrame:
    """Count files, lines, malformed and duplicate lines, and views per UTC hour of ``days``, including hours with no dump."""
    calendar = create_local_df(
        lines.sparkSession, schema_of(dt=STRING), [(day,) for day in days]
    )
    all_hours = calendar.select(explode(hourly_timestamps()).alias("dump_hour"))
    line_count = col("copies")
    is_valid = col("good")
    views = when(is_valid, split_part("raw_line", lit(" "), lit(3)).cast("long"))
    metrics = {
        "lines": line_count,
        "malformed": when(~is_valid, line_count),
        "repeated": line_count - 1,
        "views": views * line_count,
    }
    hourly_stats = (
        lines.filter(within_days(days, "dump_hour"))
        .groupBy("dump_hour", "file_name", "raw_line")
        .agg(count("*").alias("copies"))
        .withColumn("good", is_well_formed())
        .groupBy("dump_hour")
        .agg(
            count_distinct("file_name").alias("files"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items())
        )
    )
    return all_hours.join(hourly_stats, "dump_hour", "left").fillna(0)


def top_pages(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most viewed pages per site and day, with their share of the site's total views."""
    views = page_views(lines)
    page_totals = views.groupBy("dt", "site", "title").agg(
        F.sum("views").alias("views")
    )
    site_totals = page_totals.groupBy("dt", "site").agg(
        F.sum("views").alias("site_views")
    )
    top_n = get_top_n_per_group(
        page_totals, ["dt", "site"], [desc("views"), asc("title")], limit
    )
    share = try_divide("views", "site_views").alias("share")
    return top_n.join(site_totals, ["dt", "site"]).select(
        "dt", "site", "place", "title", "views", share
    )


def trending_pages(
    lines: DataFrame, min_views: int = 100, min_lift: int = 5, prior_days: int = 7
) -> DataFrame:
    """Return titles with at least ``min_lift`` times their mean daily views over the preceding ``prior_days``.

    The earliest days of the dumps are excluded because their lookback window is incomplete.
    """
    first_day = lines.select(utc_day_number(F.min("dump_hour"))).scalar()
    lookback_window = (
        Window.partitionBy("title").orderBy("day").rangeBetween(-prior_days, -1)
    )
    views = col("views")
    prior_views = col("prior_views")
    return (
        _daily_title_views(lines)
        .withColumn("prior_views", coalesce(F.sum(views).over(lookback_window), lit(0)))
        .filter(col("day") >= first_day + prior_days)
        .filter((views >= min_views) & (prior_days * views >= min_lift * prior_views))
        .withColumn("dt", day_key(date_from_unix_date("day")))
        .select(
            "dt",
            "title",
            "views",
            "prior_views",
            try_divide(prior_days * views, prior_views).alias("lift"),
        )
    )


def film_page_views(
    raw_df: DataFrame, lines: DataFrame, days: Collection[str]
) -> DataFrame:
    """Join each film-day in ``days`` to the page views for its title on that day and the previous day."""
    title = translate(trim(F.min("movie_nm")), " ", "_")
    films = keep(daily_audience(raw_df.filter(in_periods(days)), title.alias("title")))
    title_views = _daily_title_views(
        lines.filter(within_days(days, "dump_hour", days_before=1))
    )

    # Explode each film-day into same-day and previous-day join keys, so the much larger side is joined only once.
    exploded_films = films.withColumn("back", explode(lit([0, 1]))).withColumn(
        "day", day_number() - col("back")
    )
    joined = salted_left_join(exploded_films, title_views, ["title", "day"])
    return joined.groupBy("dt", FILM_KEY, "title", "audience").agg(
        *(
            coalesce(F.sum(when(col("back") == lag_days, col("views"))), lit(0)).alias(
                name
            )
            for lag_days, name in enumerate(("views", "views_day_before"))
        )
    )
