"""Page-view reports."""

from pyspark.sql import DataFrame, SparkSession

from marquee.queries import DUMP_MONTH
from marquee.reports.page_views import (
    audit_hours,
    film_page_views,
    top_pages,
    trending_pages,
)
from marquee.sources.tables import read_table


def wiki_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, malformed and duplicate lines for every hour of the dump month."""
    return audit_hours(read_table(spark, data_dir, "wiki_lines"), DUMP_MONTH)


def wiki_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per site and day."""
    return top_pages(read_table(spark, data_dir, "wiki_lines"))


def wiki_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose daily views spike relative to the previous week."""
    return trending_pages(read_table(spark, data_dir, "wiki_lines"))


def film_wiki_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film's daily audience to its page views for the dump month."""
    raw = read_table(spark, data_dir, "chart_raw")
    lines = read_table(spark, data_dir, "wiki_lines")
    return film_page_views(raw, lines, DUMP_MONTH)
