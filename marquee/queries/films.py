"""Box-office reports."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import per_day
from marquee.reports import films, rankings
from marquee.reports.concentration import CONCENTRATION, concentration
from marquee.sources.tables import read_table


def rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films within each day using the average, min, dense and ordinal methods for ties."""
    return rankings.daily_ranks(read_table(spark, data_dir, "chart_raw"))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's weekly rank alongside its rank in the previous week."""
    return rankings.weekly_ranks(read_table(spark, data_dir, "chart_raw"))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's daily rank change and its share of the day's sales."""
    return rankings.rank_changes(read_table(spark, data_dir, "chart_raw"))


def segment_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by audience for each day and label combination."""
    raw = read_table(spark, data_dir, "chart_raw")
    labels = read_table(spark, data_dir, "movie_labels")
    return rankings.top_films_by_segment(raw, labels)


def label_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly market share by label, with subtotals."""
    return rankings.market_share(
        read_table(spark, data_dir, "chart_raw"),
        read_table(spark, data_dir, "movie_labels"),
    )


def film_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's date range and its total, peak and first-week audience."""
    return films.run_summaries(read_table(spark, data_dir, "chart_raw"))


def cumulative_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's cumulative audience, rolling seven-day total and week-on-week change."""
    return films.running_totals(read_table(spark, data_dir, "chart_raw"))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's streaks of consecutive chart days."""
    return films.streaks(read_table(spark, data_dir, "chart_raw"))


def release_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly audience retention for each release-month cohort."""
    return films.cohort_retention(read_table(spark, data_dir, "chart_raw"))


def audience_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay curve to each film's daily audience."""
    return films.decay_fits(read_table(spark, data_dir, "chart_raw"))


def apply_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience concentration per slice by applying a user-defined function to each day's rows."""
    audience_rows = read_table(spark, data_dir, "chart_raw").select(
        "dt", "slice_name", "audi_cnt"
    )
    return per_day.apply_per_day(
        audience_rows, concentration, CONCENTRATION, {"portion": 0.5}
    )
