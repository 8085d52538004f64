"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee import schemas

TABLES = {
    "chart_raw": schemas.RAW_CHART,
    "chart_responses": schemas.RESPONSES,
    "movie_labels": schemas.FILM_LABELS,
    "done_markers": schemas.MARKERS,
    "wiki_lines": schemas.DUMP_LINES,
    "hourly_files": schemas.DELIVERIES,
    "task_runs": schemas.TASK_RUNS,
    "webhook_responses": schemas.WEBHOOK_RESPONSES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``path`` as a stream that picks up files as they arrive."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The streaming file source requires a directory unless the path is a glob.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])
