"""Jobs that ingest page-view dumps into Parquet tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import DUMP_LINES, PAGE_VIEWS, STRING, schema_of
from marquee.sources import dumps
from marquee.store.partitioned import PartitionedTable

Tables = tuple[PartitionedTable, PartitionedTable]


def _write_page_views(
    lines: DataFrame, root: str, days: Collection[str], rebalance: bool
) -> Tables:
    views = PartitionedTable(
        lines.sparkSession, f"{root}/page_views", PAGE_VIEWS, rebalance=rebalance
    )
    malformed = PartitionedTable(
        lines.sparkSession, f"{root}/malformed", schema_of(DUMP_LINES, dt=STRING)
    )
    malformed.replace(
        lines.filter(~dumps.is_well_formed()).withColumn("dt", dumps.dump_day()), days
    )
    views.replace(dumps.page_views(lines), days)
    return views, malformed


def ingest_dumps(
    spark: SparkSession, source: str, root: str, days: Collection[str]
) -> Tables:
    """Load the text dumps for ``days`` and return the page-view and malformed-line tables, partitioned by day.

    Every line is written to one of the two. Only days that have dumps are overwritten, so a mistyped path or an
    expired dump cannot delete previously loaded data. Large dumps are converted without a shuffle.
    """
    days = dumps.dumped_days(spark, source).intersection(days)
    return _write_page_views(
        dumps.read_dumps(spark, source, days),
        root,
        days,
        dumps.has_small_files(spark, source, days),
    )


def ingest_bundles(
    spark: SparkSession, source: str, root: str, days: Collection[str]
) -> Tables:
    """Like ``ingest_dumps``, but read from bundles. Malformed lines keep the name of their source dump."""
    days = dumps.bundled_days(spark, source).intersection(days)
    return _write_page_views(
        dumps.read_bundles(spark, source, days), root, days, rebalance=False
    )
