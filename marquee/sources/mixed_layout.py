"""Read and write raw charts in the layout of a loader that partitions each request by its own parameters.

A day partition can contain both data files and subdirectories such as ``multiMovieYn=V`` and
``repNationCd=V/areaCd=W``. Spark's partition discovery rejects this layout, so files are read recursively and the
request parameters are parsed from their paths.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    translate,
    url_decode,
)
from pyspark.sql.types import StructType

from marquee.functions.labels import LABEL_COLUMNS, LABELS
from marquee.functions.slices import extract_parameter_names, extract_parameter_value
from marquee.operators.merge import tag_slice
from marquee.schemas import RAW_CHART, STRING, schema_of
from marquee.session import create_local_df
from marquee.store.folders import exists, list_matching_paths
from marquee.store.partitioned import DAILY, NULL_PARTITION, write_partitions

_FILE_SCHEMA = StructType(
    [
        field
        for field in RAW_CHART
        if field.name not in ("dt", "slice_name", *LABEL_COLUMNS)
    ]
)
_DAY_AND_FOLDERS = r"^.*/dt=([0-9]{8})(?:/(.*))?/[^/]*\z"


def write_by_request(df: DataFrame, root: str) -> None:
    """Write the already materialized ``df``, partitioned by ``dt`` and then by each parameter in ``url_param``.

    Runs one write per distinct sequence of parameter names, regardless of the number of values and days.
    """
    url_param = col("url_param")
    param_names = array_join(extract_parameter_names(url_param), "&")
    for (names,) in df.select(param_names).distinct().collect():
        partition_cols = {
            name: extract_parameter_value(url_param, name)
            for name in names.split("&")
            if name
        }
        if conflicts := set(map(str.lower, partition_cols)).intersection(df.columns):
            raise ValueError(
                f"request parameters cannot be named like columns: {', '.join(sorted(conflicts))}"
            )
        write_partitions(
            df.filter(param_names == names)
            .withColumns(partition_cols)
            .drop("url_param"),
            root,
            DAILY,
            list(partition_cols),
        )


def _unescape_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def read_by_request(
    spark: SparkSession,
    root: str,
    schema: StructType,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Recursively read the files for ``days`` (all by default), deriving ``dt`` and ``url_param`` from their paths."""
    paths = [
        f"{root}/{partition}"
        for partition in list_matching_paths(spark, root, DAILY.pattern(days))
    ]
    if not paths:
        return create_local_df(spark, schema_of(schema, dt=STRING, url_param=STRING))
    day, subdirs = (
        regexp_extract("_metadata.file_path", _DAY_AND_FOLDERS, group)
        for group in (1, 2)
    )
    # Values are escaped twice: once in the partition directory name and again in the file URI.
    url_param = _unescape_path(
        _unescape_path(translate(replace(subdirs, lit(NULL_PARTITION)), "/", "&"))
    )
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return df.withColumns({"dt": day, "url_param": url_param})


def write_mixed_layout(raw_chart: DataFrame, root: str) -> None:
    """Export a raw chart to a new directory, partitioned by day and then by each row's first non-null label, if any."""
    if exists(raw_chart.sparkSession, root):
        raise FileExistsError(f"{root} exists already")
    url_param = coalesce(
        *(concat(lit(f"{label.parameter}="), label.column) for label in LABELS), lit("")
    )
    write_by_request(
        raw_chart.select("dt", url_param.alias("url_param"), *_FILE_SCHEMA.names), root
    )


def read_mixed_layout(
    spark: SparkSession, root: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read ``days`` (all by default) as one raw chart. Labels missing from a row's partition path are null."""
    return tag_slice(read_by_request(spark, root, _FILE_SCHEMA, days)).select(
        RAW_CHART.names
    )
