"""Read and parse hourly CSV files.

Files are streamed through Spark's CSV reader. A recorded *delivery* is one arrival of one file, with its full text in
a column, so that reader cannot be used. Deliveries are instead parsed in the JVM with two regular expressions. Their
quantifiers are possessive, so they run in linear time without growing the stack.
"""

from collections.abc import Collection
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    size,
    split,
    to_timestamp_ntz,
    transform,
    when,
    xxhash64,
)

from marquee.functions.parsing import cast_if_matches
from marquee.functions.timekeys import SEOUL
from marquee.operators.ranking import get_latest_per_group
from marquee.operators.skew import broadcast_if_small
from marquee.periods import parse_hour
from marquee.schemas import DELIVERIES, TIMESTAMP, LONG, STRING, schema_of
from marquee.session import create_local_df
from marquee.store.folders import find_data_file, list_matching_paths
from marquee.store.scratch import keep

CSV_COLUMNS = ("id", "name", "value")
# Eighteen digits always fit in a bigint.
INTEGER_PATTERN = r"-?[0-9]{1,18}"

_CSV_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "columnPruning": False,
    "columnNameOfCorruptRecord": "record",
}
_FILE = ["interval_start", "file_name"]
_RECENCY = ("arrived_at", "file_id")
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_AND_COMMA = rf"\G({_FIELD}),"
# Skips a byte order mark and empty lines, then captures everything up to an unquoted line break.
_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_HOUR_FOLDER = r"/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]+\z"


def read_hourly_csv(
    spark: SparkSession, root: str, hours: Collection[str] | None = None
) -> DataFrame:
    """Read ``root/yyyy/MM/dd/HH/*.csv`` for the given ``hours`` in Seoul time (all hours by default).

    The output matches ``split_records``, except that the reader also normalizes a file's line endings to LF inside
    quotes. Files may be of any size. A header that does not match ``CSV_COLUMNS`` causes an error.
    """
    hour_dirs = list_matching_paths(
        spark, root, "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
    )
    paths = {hour_dir.replace("/", ""): f"{root}/{hour_dir}" for hour_dir in hour_dirs}
    csv_hours = [
        hour
        for hour in paths
        if (hours is None or hour in hours)
        and find_data_file(spark, paths[hour], ".csv")
    ]
    # As with deliveries, a placeholder row represents an hour whose files are all empty.
    hour_starts = [
        (parse_hour(hour).replace(tzinfo=ZoneInfo(SEOUL)),) for hour in csv_hours
    ]
    placeholders = split_records(
        create_local_df(spark, schema_of(interval_start=TIMESTAMP), hour_starts).to(
            DELIVERIES
        )
    )
    if not csv_hours:
        return placeholders
    reader = spark.read.schema(
        schema_of(**dict.fromkeys([*CSV_COLUMNS, "record"], STRING))
    ).options(**_CSV_OPTIONS)
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    local_hour = to_timestamp_ntz(
        regexp_extract(path, _HOUR_FOLDER, 1), lit("yyyy/MM/dd/HH")
    )
    records = reader.csv([paths[hour] for hour in csv_hours]).select(
        xxhash64(path, modified_at).alias("file_id"),
        concat_ws(" ", local_hour, lit(SEOUL))
        .cast("timestamp")
        .alias("interval_start"),
        col("_metadata.file_name").alias("file_name"),
        modified_at.alias("arrived_at"),
        monotonically_increasing_id().alias("record_no"),
        "record",
        col("record").isNull().alias("accepted"),
        *(
            when(col("record").isNull(), nullif(column, lit(""))).alias(column)
            for column in CSV_COLUMNS
        ),
    )
    return records.unionByName(placeholders)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per hour and file name. Even an empty delivery supersedes earlier ones."""
    return get_latest_per_group(deliveries, _FILE, *_RECENCY)


def latest_records(df: DataFrame) -> DataFrame:
    """Split the latest deliveries into records. Output of ``read_hourly_csv`` is already split and is returned as is.

    Superseded deliveries are identified from metadata columns, so file contents are only shuffled when there are too
    many superseded IDs to broadcast.
    """
    if "csv_text" not in df.columns:
        return df
    newer_count = (
        row_number().over(Window.partitionBy(_FILE).orderBy(*map(desc, _RECENCY))) - 1
    )
    superseded_ids = keep(
        df.select("file_id", newer_count.alias("newer"))
        .filter("newer > 0")
        .select("file_id")
    )
    return split_records(
        df.join(broadcast_if_small(superseded_ids), "file_id", "left_anti")
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and only need a plain comma split."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def split_records(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into one row per record after the header, keeping its metadata columns.

    ``record`` is the raw text and ``record_no`` increases with its position. A record is ``accepted`` if it has as many
    fields as the header; ``id``, ``name`` and ``value`` then hold the matching fields, or null for empty ones.
    A file without records yields one row in which all of these are null, so that it can still be counted.
    """
    metadata_cols = [column for column in deliveries.columns if column != "csv_text"]
    lines = col("_lines")
    header = col("_header")
    fields = col("_fields")
    indexes = {
        f"_{column}_at": array_position(header, column).cast("int") - 1
        for column in CSV_COLUMNS
    }
    with_header = (
        deliveries.select(
            *metadata_cols, regexp_extract_all("csv_text", lit(_RECORD)).alias("_lines")
        )
        .withColumn("_header", _fields(get(lines, 0)))
        .withColumns({"_width": coalesce(array_size(header), lit(0)), **indexes})
    )
    data_lines = posexplode_outer(F.slice(lines, 2, size(lines))).alias(
        "record_no", "record"
    )
    records = with_header.select(
        *metadata_cols, "_width", *indexes, data_lines
    ).withColumn("_fields", _fields(col("record")))

    is_accepted = array_size(fields) == col("_width")
    field_cols = [
        when(is_accepted, nullif(get(fields, col(index_col)), lit(""))).alias(column)
        for column, index_col in zip(CSV_COLUMNS, indexes, strict=True)
    ]
    return records.select(
        *metadata_cols,
        col("record_no").cast("long"),
        "record",
        is_accepted.alias("accepted"),
        *field_cols,
    )


def parse_bigint(column: str) -> Column:
    """Cast a column to bigint, returning null unless it is an optional minus sign followed by 1 to 18 digits."""
    return cast_if_matches(col(column), INTEGER_PATTERN, LONG)


def accepted_records(records: DataFrame) -> DataFrame:
    """Filter to accepted records and cast ``id`` and ``value`` to bigint."""
    typed = records.filter("accepted").withColumns(
        {column: parse_bigint(column) for column in ("id", "value")}
    )
    return typed.drop("accepted", "record")


def current_records(deliveries: DataFrame) -> DataFrame:
    """Return the accepted, typed records of the latest deliveries."""
    return accepted_records(latest_records(deliveries))


def overflow_safe_sum(column: Column | str) -> Column:
    """Sum as a decimal to avoid intermediate overflow, since a few 18-digit values can exceed the bigint range."""
    return F.sum(
        (col(column) if isinstance(column, str) else column).cast("decimal(28, 0)")
    )
