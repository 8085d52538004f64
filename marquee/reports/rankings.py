"""Daily and weekly film rankings and monthly market shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS, LABELS, decode_letter
from marquee.functions.timekeys import key_to_date, day_number, month_key, week_start
from marquee.operators.dimension import alias_stored_labels, stored_column_name
from marquee.operators.enrich import resolve_label
from marquee.operators.film_days import daily_audience, daily_labels, film_days
from marquee.operators.ranking import Ranking, get_top_n_per_group
from marquee.operators.skew import broadcast_period_summary
from marquee.store.scratch import keep

UNKNOWN, ALL = "unknown", "all"


def daily_ranks(raw_df: DataFrame) -> DataFrame:
    """Rank each day's films by audience using four tie-handling methods. Ordinal ranks break ties by film code."""
    rank_methods = {
        f"rank_{method}": method for method in ("average", "min", "dense", "ordinal")
    }
    films = keep(film_days(raw_df, F.max("audi_cnt").alias("audience")))
    return Ranking("dt", "audience", rank_methods, tie_break=[FILM_KEY]).apply(films)


def weekly_ranks(raw_df: DataFrame) -> DataFrame:
    """Rank films by audience for each Monday-to-Sunday week, and include each film's rank in the previous week."""
    weekly_totals = keep(
        daily_audience(raw_df)
        .groupBy(week_start(key_to_date()).alias("week_start"), FILM_KEY)
        .agg(count("*").cast("int").alias("days"), F.sum("audience").alias("audience"))
    )
    previous_week_window = (
        Window.partitionBy(FILM_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    ranked = Ranking("week_start", "audience", {"chart_rank": "average"}).apply(
        weekly_totals
    )
    return ranked.withColumn(
        "previous_rank", F.max("chart_rank").over(previous_week_window)
    )


def rank_changes(raw_df: DataFrame) -> DataFrame:
    """Compute rank change and sales share across all of a day's films; the feed's values cover only one top-ten list.

    ``entry`` is ``new`` on a film's first appearance, ``held`` if it charted the previous day, or ``back`` after a gap.
    """
    films = keep(daily_audience(raw_df, F.max("sales_amt").alias("sales")))
    daily_sales = films.groupBy("dt").agg(F.sum("sales").alias("day_sales"))
    ranked = Ranking("dt", "audience", {"chart_rank": "average"}).apply(films)
    film_window = Window.partitionBy(FILM_KEY).orderBy("dt")
    gap_days = day_number() - lag(day_number()).over(film_window)
    return ranked.join(broadcast_period_summary(daily_sales), "dt").select(
        "dt",
        FILM_KEY,
        "audience",
        "chart_rank",
        when(
            gap_days == 1, lag("chart_rank").over(film_window) - col("chart_rank")
        ).alias("rank_inten"),
        when(gap_days.isNull(), "new")
        .when(gap_days == 1, "held")
        .otherwise("back")
        .alias("entry"),
        try_divide(100.0 * col("sales"), "day_sales").alias("sales_share"),
    )


def top_films_by_segment(
    raw_df: DataFrame, dimension: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each day's top films by audience for every combination of the two labels.

    Titles account for most of a row's size, so they are joined only for the top films to avoid shuffling the rest.
    """
    films = daily_audience(raw_df, *(label.smallest() for label in LABELS))
    labelled = films.join(alias_stored_labels(dimension), FILM_KEY, "left").withColumns(
        {label.column: coalesce(resolve_label(label), lit(UNKNOWN)) for label in LABELS}
    )
    top_n = get_top_n_per_group(
        labelled, ["dt", *LABEL_COLUMNS], [desc("audience"), asc(FILM_KEY)], limit
    )
    return (
        raw_df.select("dt", FILM_KEY, "movie_nm")
        .join(broadcast_period_summary(top_n), ["dt", FILM_KEY])
        .groupBy("dt", *LABEL_COLUMNS, "place", FILM_KEY)
        .agg(F.min("movie_nm").alias("movie_nm"), F.max("audience").alias("audience"))
    )


def market_share(raw_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the monthly film count, audience and share for each pair of labels, with subtotals shown as ``all``.

    Each film uses the same labels for all months: the dimension's values, falling back to the earliest in the chart.
    """
    film_window = Window.partitionBy(FILM_KEY)
    resolved_labels = {
        label.column: coalesce(
            stored_column_name(label.column),
            decode_letter(F.min(label.claim()).over(film_window)),
            lit(UNKNOWN),
        )
        for label in LABELS
    }
    film_months = (
        daily_labels(raw_df, F.max("audi_cnt").alias("audience"))
        .join(alias_stored_labels(dimension), FILM_KEY, "left")
        .withColumns(resolved_labels)
        .filter(col("audience").isNotNull())
        .groupBy(FILM_KEY, month_key().alias("month_key"), *LABEL_COLUMNS)
        .agg(F.sum("audience").alias("audience"))
    )
    label_subsets = [LABEL_COLUMNS, *((column,) for column in LABEL_COLUMNS), ()]
    segments = film_months.groupingSets(
        [("month_key", *subset) for subset in label_subsets],
        "month_key",
        *LABEL_COLUMNS,
    )
    totals = segments.agg(
        count("*").alias("films"), F.sum("audience").alias("audience")
    ).fillna(ALL)
    is_month_total = array(*LABEL_COLUMNS) == array(*(lit(ALL) for _ in LABELS))
    month_audience = F.max(when(is_month_total, col("audience"))).over(
        Window.partitionBy("month_key")
    )
    return totals.withColumn("share", try_divide("audience", month_audience))
