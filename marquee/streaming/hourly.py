"""Streaming jobs for the hourly inputs: CSV deliveries, page-view dumps and the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.timekeys import hour_key
from marquee.plans.status import Outbox, build_ok_messages
from marquee.schemas import TIMESTAMP, LONG, STRING, schema_of
from marquee.sources.csv_files import (
    latest_deliveries,
    split_records,
    parse_bigint,
    overflow_safe_sum,
)
from marquee.sources.dumps import page_views
from marquee.store.partitioned import PartitionedTable
from marquee.streaming.batches import DailyTableRefresher, StreamConfig

HOURLY_TOTALS_SCHEMA = schema_of(
    dt=STRING, hour_key=STRING, files=LONG, records=LONG, rejected=LONG, total=LONG
)
SITE_TOTALS_SCHEMA = schema_of(
    dt=STRING, site=STRING, lines=LONG, views=LONG, bytes=LONG, last_hour=TIMESTAMP
)


def _compute_delivery_totals(deliveries: DataFrame) -> DataFrame:
    totals = (
        split_records(deliveries)
        .groupBy("file_id", "interval_start", "file_name", "arrived_at")
        .agg(
            count_if("accepted").alias("records"),
            count_if(~col("accepted")).alias("rejected"),
            overflow_safe_sum(parse_bigint("value")).alias("total"),
        )
    )
    return totals.withColumn("hour_key", hour_key("interval_start")).withColumn(
        "dt", substring("hour_key", 1, 8)
    )


def _compute_hourly_totals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("dt", "hour_key").agg(
        count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        F.sum("total").cast("long").alias("total"),
    )


def stream_hourly_totals(
    deliveries: DataFrame, table: PartitionedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain hourly totals in Seoul time. Each file is parsed once; a redelivery supersedes its earlier totals."""
    return config.each_batch(
        deliveries,
        DailyTableRefresher(
            config,
            table,
            _compute_delivery_totals,
            latest_deliveries,
            _compute_hourly_totals,
        ),
    )


def _merge_site_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(column).alias(column) for column in ("lines", "views", "bytes")]
    return totals.groupBy("dt", "site").agg(
        *sum_exprs, F.max("last_hour").alias("last_hour")
    )


def _compute_site_totals(lines: DataFrame) -> DataFrame:
    return _merge_site_totals(
        page_views(lines).withColumns({"lines": lit(1), "last_hour": col("dump_hour")})
    )


def stream_site_totals(
    lines: DataFrame, table: PartitionedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain daily traffic totals per site. A dump that arrives days late still counts towards its event date."""
    return config.each_batch(
        lines,
        DailyTableRefresher(
            config,
            table,
            _compute_site_totals,
            _merge_site_totals,
            lambda totals: totals,
        ),
    )


def enqueue_success_notifications(
    runs: DataFrame, outbox: Outbox, config: StreamConfig
) -> StreamingQuery:
    """Enqueue one OK message per step and hour. The outbox handles deduplication."""
    return config.each_batch(
        runs, lambda batch, _: outbox.add(build_ok_messages(batch))
    )
