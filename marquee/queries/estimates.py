"""Approximate reports."""

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.sketches import store_film_sketches
from marquee.reports import estimates
from marquee.sources.tables import read_table
from marquee.store.scratch import new_scratch_path


def approx_distinct_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct film counts per slice, by month and overall, from stored daily sketches."""
    sketches = store_film_sketches(
        read_table(spark, data_dir, "chart_raw"), new_scratch_path(spark, "sketches")
    )
    return estimates.estimate_distinct_films(sketches.read())


def approx_audience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of audience per month and slice."""
    return estimates.audience_quantiles(read_table(spark, data_dir, "chart_raw"))


def approx_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily ranks, with exact ranks for the top ten."""
    return estimates.approximate_ranks(read_table(spark, data_dir, "chart_raw"))


def wiki_approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct page count per day and over the trailing week."""
    return estimates.estimate_distinct_pages(read_table(spark, data_dir, "wiki_lines"))


def wiki_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that account for at least 0.1% of all views."""
    return estimates.heavy_hitters(read_table(spark, data_dir, "wiki_lines"))
