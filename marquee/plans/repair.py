"""Jobs that validate and deduplicate chart data."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when, xxhash64

from marquee.functions.labels import FILM_KEY
from marquee.functions.parsing import matches_fully
from marquee.functions.slices import get_implied_labels
from marquee.periods import in_periods, list_periods
from marquee.schemas import BOOLEAN, LONG, STRING, scalar_columns, schema_of
from marquee.session import create_local_df
from marquee.store.markers import MarkerLog
from marquee.store.partitioned import PartitionedTable
from marquee.store.snapshots import SnapshotTable

_REPAIR = "repair"
_REPAIR_REPORT = schema_of(
    dt=STRING, rows_before=LONG, most_copies=LONG, rewritten=BOOLEAN
)


def first_failed_check() -> Column:
    """Return the name of the first validation check that a raw chart row fails, or null if the row is valid."""
    film_code = col(FILM_KEY)
    label_checks = [
        col(column).eqNullSafe(value)
        for column, value in get_implied_labels(col("slice_name")).items()
    ]
    return (
        when(film_code.isNull() | (trim(film_code) == ""), "no_code")
        .when(~matches_fully(film_code, "[0-9A-Z]{8}"), "bad_code")
        .when(col("audi_cnt").isNull(), "no_audience")
        .when((col("audi_cnt") < 0) | (col("sales_amt") < 0), "negative")
        .when(~reduce(and_, label_checks), "label_mismatch")
    )


def validate(
    raw: DataFrame, root: str, days: Collection[str] | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Split ``days`` (default: all) into a table of valid rows and a quarantine of full rows with a ``reason``."""
    days = list_periods(raw) if days is None else days
    valid_table = PartitionedTable(raw.sparkSession, f"{root}/passing", raw.schema)
    quarantine_table = PartitionedTable(
        raw.sparkSession, f"{root}/quarantine", schema_of(raw.schema, reason=STRING)
    )
    checked = raw.filter(in_periods(days)).withColumn("reason", first_failed_check())
    quarantine_table.replace(checked.filter(col("reason").isNotNull()), days)
    valid_table.replace(checked.filter(col("reason").isNull()), days)
    return valid_table, quarantine_table


def _estimate_duplicates(df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return each day's row count and maximum rows per hash. Shuffling hashes is far cheaper than shuffling rows."""
    hash_counts = df.groupBy("dt", xxhash64(*scalar_columns(df.schema))).count()
    return {
        day: (total, max_count)
        for day, total, max_count in hash_counts.groupBy("dt")
        .agg(F.sum("count"), F.max("count"))
        .collect()
    }


def deduplicate_table(
    table: PartitionedTable, journal_root: str, days: Collection[str] | None = None
) -> DataFrame:
    """Remove exact duplicate rows, rewriting only the day partitions that contain them.

    Deduplicated partitions are published to a journal before they replace the originals. If that step is interrupted,
    the next call completes it from the journal, so no row is lost; make that call before reloading those days.
    Returns one row per day with ``rows_before``, ``most_copies`` and whether it was ``rewritten``.
    """
    journal = SnapshotTable(
        table.spark, f"{journal_root}/rows", schema_of(table.schema, copies=LONG)
    )
    markers = MarkerLog(table.spark, f"{journal_root}/markers")

    def apply_journal(repaired_days: Collection[str]) -> None:
        if repaired_days:
            with markers.writing(_REPAIR, repaired_days):
                table.replace(
                    journal.read().filter(in_periods(repaired_days)),
                    repaired_days,
                    staged=True,
                )

    apply_journal(markers.progress().unfinished(_REPAIR))

    daily_stats, max_copies = _estimate_duplicates(table.read(days)), {}
    if candidate_days := [
        day for day, (_, max_count) in daily_stats.items() if max_count > 1
    ]:
        journal.publish(
            table.read(candidate_days)
            .groupBy(table.schema.names)
            .agg(count("*").alias("copies"))
        )
        max_copies = dict(
            journal.read()
            .filter(col("copies") > 1)
            .groupBy("dt")
            .max("copies")
            .collect()
        )
        apply_journal(max_copies)
    report = [
        (day, total, max_copies.get(day, 1), day in max_copies)
        for day, (total, _) in daily_stats.items()
    ]
    return create_local_df(table.spark, _REPAIR_REPORT, report)
