"""Hourly page-view dumps: text files with one ``site title views bytes`` line per page."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, split, substring, timestamp_seconds, url_decode

from marquee.functions.parsing import matches_fully
from marquee.functions.timekeys import (
    DAY_SECONDS,
    HOUR_SECONDS,
    day_key,
    day_number,
    utc_date,
)
from marquee.schemas import DUMP_LINES, STRING, schema_of
from marquee.session import create_local_df
from marquee.settings import get_size_bytes
from marquee.sources.tables import stream_files
from marquee.store.folders import find_data_file, list_matching_paths, read_glob
from marquee.store.partitioned import DAILY, PartitionGranularity

# Dumps are partitioned by UTC hour, e.g. ``hour=2024030100``.
DUMP_PARTITIONING = PartitionGranularity({"hour": 10})

_FILE_SCHEMA = schema_of(raw_line=STRING, hour=STRING)
_WELL_FORMED = r"[^ ]++ [^ ]++ [0-9]{1,12}+ [0-9]{1,12}+"


def dumped_days(spark: SparkSession, root: str) -> set[str]:
    """Return the days that have at least one dump partition."""
    return {
        DUMP_PARTITIONING.period(partition)[:8]
        for partition in list_matching_paths(spark, root, "hour=*")
    }


def _with_source_metadata(
    lines: DataFrame, file_name_col: str = "_metadata.file_name"
) -> DataFrame:
    epoch_seconds = (
        day_number("hour").cast("long") * DAY_SECONDS
        + substring("hour", 9, 2).cast("int") * HOUR_SECONDS
    )
    return lines.select(
        file_name_col, timestamp_seconds(epoch_seconds).alias("dump_hour"), "raw_line"
    )


def read_dumps(spark: SparkSession, root: str, days: Collection[str]) -> DataFrame:
    """Read all dump lines for ``days``, with their file name and hour. Files may be compressed."""
    if not (available_days := dumped_days(spark, root).intersection(days)):
        return create_local_df(spark, DUMP_LINES)
    hour_glob = "hour={" + ",".join(sorted(available_days)) + "}??"
    return _with_source_metadata(
        read_glob(spark, root, hour_glob, _FILE_SCHEMA, "text")
    )


def has_small_files(spark: SparkSession, root: str, days: Collection[str]) -> bool:
    """Estimate whether a task would read several dump files, by sampling one file from the latest of ``days``."""
    hour_dirs = list_matching_paths(spark, root, f"hour={max(days)}??") if days else []
    sample_file = hour_dirs and find_data_file(spark, f"{root}/{hour_dirs[0]}")
    return not sample_file or 2 * sample_file[1] < get_size_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )


def bundled_days(spark: SparkSession, root: str) -> set[str]:
    """Return the days that have a partition of bundles (compacted dumps)."""
    return {
        DAILY.period(partition)
        for partition in list_matching_paths(spark, root, DAILY.pattern())
    }


def read_bundles(spark: SparkSession, root: str, days: Collection[str]) -> DataFrame:
    """Like ``read_dumps``, but read the ``dt=yyyyMMdd/*`` text files into which small dumps have been compacted.

    Each line begins with the hour as ``yyyyMMddHH`` and the URL-encoded name of its dump, each followed by a space.
    """
    bundles = read_glob(
        spark, root, DAILY.pattern(days), schema_of(line=STRING, dt=STRING), "text"
    )
    fields = split("line", " ", 3)
    lines = bundles.withColumns(
        {"hour": fields[0], "file_name": url_decode(fields[1]), "raw_line": fields[2]}
    )
    return _with_source_metadata(lines, "file_name")


def stream_dumps(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from dump files as they arrive. At least one file must exist when the stream starts."""
    return _with_source_metadata(
        stream_files(spark, root, _FILE_SCHEMA, files_per_batch, "text")
    )


def is_well_formed() -> Column:
    """Check that a line has four non-empty fields separated by single spaces, the last two of 1 to 12 digits."""
    return matches_fully(col("raw_line"), _WELL_FORMED)


def dump_day() -> Column:
    """Return the UTC day key of a line's ``dump_hour``."""
    return day_key(utc_date("dump_hour"))


def page_views(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed rows. Fields are not trimmed, unquoted or decoded."""
    fields = col("_fields")
    return (
        lines.filter(is_well_formed())
        .withColumn("_fields", split("raw_line", " "))
        .select(
            dump_day().alias("dt"),
            "dump_hour",
            fields[0].alias("site"),
            fields[1].alias("title"),
            fields[2].cast("long").alias("views"),
            fields[3].cast("long").alias("bytes"),
        )
    )
