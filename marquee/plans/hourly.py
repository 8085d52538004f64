"""Jobs for hourly data. Hours are identified by a ``yyyyMMddHH`` key, in Seoul time unless otherwise specified."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from marquee.functions.timekeys import SEOUL, hour_key, hour_parts
from marquee.operators.skew import broadcast_if_small
from marquee.periods import within_hours, in_periods, list_periods
from marquee.schemas import HOURLY_RECORDS, TIMESTAMP, LONG, STRING, schema_of
from marquee.session import cached
from marquee.sources.csv_files import (
    accepted_records,
    current_records,
    latest_records,
    overflow_safe_sum,
)
from marquee.store.markers import MarkerLog
from marquee.store.partitioned import HOURLY, PartitionGranularity, PartitionedTable
from marquee.store.snapshots import SnapshotTable

REJECTED_RECORDS = schema_of(
    file_id=LONG,
    interval_start=TIMESTAMP,
    file_name=STRING,
    record_no=LONG,
    record=STRING,
)
NAME_TOTALS = schema_of(hour_key=STRING, name=STRING, records=LONG, total=LONG)
LATEST_VALUES = schema_of(
    id=LONG,
    name=STRING,
    value=LONG,
    interval_start=TIMESTAMP,
    file_id=LONG,
    first_interval=TIMESTAMP,
    records=LONG,
)
_NUMBERED_RECORDS = schema_of(HOURLY_RECORDS, record_no=LONG, hour_key=STRING)
_BY_HOUR_KEY = PartitionGranularity({"hour_key": 10})
_UPSERT = "upsert"


def hourly_partitioned_table(
    spark: SparkSession, root: str, schema: StructType
) -> PartitionedTable:
    """Return a table with ``schema``, partitioned by zero-padded ``year``, ``month``, ``day`` and ``hour``."""
    return PartitionedTable(
        spark, root, schema_of(schema, **dict.fromkeys(HOURLY.levels, STRING)), HOURLY
    )


def write_by_hour(
    df: DataFrame, root: str, timestamp_col: str, timezone: str = SEOUL
) -> PartitionedTable:
    """Write ``df`` partitioned by the local hour of ``timestamp_col``, overwriting the partitions it covers."""
    table = hourly_partitioned_table(df.sparkSession, root, df.schema)
    table.replace(
        df.withColumn("_hour_key", hour_key(timestamp_col, timezone)).withColumns(
            hour_parts("_hour_key")
        )
    )
    return table


def _select_deliveries(
    deliveries: DataFrame, hours: Collection[str] | None
) -> tuple[DataFrame, list[str]]:
    """Return the deliveries for ``hours`` with ``hour_key`` added, and the hours to process (only those with data)."""
    selected = deliveries.withColumn("hour_key", hour_key("interval_start"))
    if hours is not None:
        selected = selected.filter(
            within_hours(hours, "interval_start", SEOUL) & in_periods(hours, "hour_key")
        )
    return selected, list_periods(selected, "hour_key")


def _classify_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest records, with parsed fields if accepted or the raw text if rejected."""
    return latest_records(deliveries).withColumn(
        "record", when(~col("accepted"), col("record"))
    )


def aggregate_by_name(records: DataFrame) -> DataFrame:
    """Count records and sum their values per Seoul hour and name."""
    totals = records.groupBy("interval_start", "name").agg(
        count("*").alias("records"),
        overflow_safe_sum("value").cast("long").alias("total"),
    )
    return totals.withColumn("hour_key", hour_key("interval_start")).select(
        NAME_TOTALS.names
    )


@dataclass(frozen=True)
class HourlyStore:
    """Output tables of ``load_hours``: accepted records, rejected records and totals."""

    records: PartitionedTable
    rejected: PartitionedTable
    totals: PartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Create a store with the standard layout under ``root``."""
        rejected_schema = schema_of(REJECTED_RECORDS, hour_key=STRING)
        return cls(
            records=hourly_partitioned_table(spark, f"{root}/records", HOURLY_RECORDS),
            rejected=PartitionedTable(
                spark, f"{root}/rejected", rejected_schema, _BY_HOUR_KEY
            ),
            totals=PartitionedTable(spark, f"{root}/totals", NAME_TOTALS, _BY_HOUR_KEY),
        )


def load_hours(
    deliveries: DataFrame, store: HourlyStore, hours: Collection[str] | None = None
) -> list[str]:
    """Load the CSV records for ``hours`` (default: all), aggregate them by name, and return the hours overwritten."""
    deliveries, hours = _select_deliveries(deliveries, hours)
    with cached(_classify_records(deliveries)) as records:
        store.rejected.replace(records.filter(~col("accepted")), hours)
        store.records.replace(
            accepted_records(records).withColumns(hour_parts("hour_key")), hours
        )
    store.totals.replace(aggregate_by_name(store.records.read(hours)), hours)
    return hours


def convert_to_parquet(deliveries: DataFrame, root: str) -> DataFrame:
    """Overwrite the unpartitioned tables ``root/records`` and ``root/rejected``, and read the records back."""
    with cached(_classify_records(deliveries)) as records:
        rejected = records.filter(~col("accepted")).select(REJECTED_RECORDS.names)
        rejected.write.mode("overwrite").parquet(f"{root}/rejected")
        accepted_records(records).select(HOURLY_RECORDS.names).write.mode(
            "overwrite"
        ).parquet(f"{root}/records")
    return deliveries.sparkSession.read.schema(HOURLY_RECORDS).parquet(
        f"{root}/records"
    )


def _upsert_latest_values(state: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into ``state``. The records must come from hours not already counted in ``state``."""
    incoming = records.withColumns(
        {"first_interval": col("interval_start"), "records": lit(1)}
    )
    by_id = incoming.unionByName(state, allowMissingColumns=True).groupBy("id")
    combined = by_id.agg(
        F.max(struct("interval_start", "file_id", "record_no", "name", "value")).alias(
            "winner"
        ),
        F.min("first_interval").alias("first_interval"),
        F.sum("records").alias("records"),
    )
    return combined.select("*", "winner.*").select(LATEST_VALUES.names)


def update_latest_values(
    deliveries: DataFrame, root: str, hours: Collection[str] | None = None
) -> SnapshotTable:
    """Upsert ``hours`` (default: all) into a table of the latest record per id, and return that table.

    The latest record is chosen by hour, then ``file_id``, then position in the file, so load order does not matter.
    Each hour's records are also stored. New hours are merged into the published table. Reloading an hour may remove
    records, so the ids it previously contained, and only those, are recomputed from their history.
    These ids are journalled before the hour is overwritten, so the next run can recover them after an interruption.
    """
    spark = deliveries.sparkSession
    latest_table = SnapshotTable(spark, f"{root}/current", LATEST_VALUES)
    hourly_table = PartitionedTable(
        spark, f"{root}/by_hour", _NUMBERED_RECORDS, _BY_HOUR_KEY
    )
    journal = SnapshotTable(spark, f"{root}/affected_ids", schema_of(id=LONG))
    markers = MarkerLog(spark, f"{root}/markers")

    deliveries, hours = _select_deliveries(deliveries, hours)
    interrupted_hours = markers.progress().unfinished(_UPSERT)
    stored_hours = set(hourly_table.periods())
    with markers.writing(_UPSERT, interrupted_hours.union(hours)):
        state, history = latest_table.read(), hourly_table.read([])
        if hours_to_recompute := interrupted_hours | stored_hours.intersection(hours):
            ids = hourly_table.read(hours_to_recompute).select("id")
            journal.publish(
                (ids.union(journal.read()) if interrupted_hours else ids).distinct()
            )
            affected_ids = broadcast_if_small(journal.read())
            state = state.join(affected_ids, "id", "left_anti")
            history = hourly_table.read(stored_hours.difference(hours)).join(
                affected_ids, "id", "left_semi"
            )
        hourly_table.replace(
            current_records(deliveries).filter(col("id").isNotNull()), hours
        )
        latest_table.publish(
            _upsert_latest_values(state, history.unionByName(hourly_table.read(hours)))
        )
    return latest_table
