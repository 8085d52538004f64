"""List and read directories on any Hadoop file system available to the session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.session import create_local_df, using_settings

# Skip the checksum sidecar files that Hadoop writes on ``file:`` paths. Parquet pages have their own checksums.
WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the paths matching a glob, relative to ``root``. The list is empty if ``root`` does not exist."""
    fs, root_path = resolve_hadoop_path(spark, root)
    prefix = f"{fs.makeQualified(root_path).toString()}/"
    _, glob_path = resolve_hadoop_path(spark, f"{root}/{pattern}")
    return [
        status.getPath().toString().removeprefix(prefix)
        for status in fs.globStatus(glob_path) or ()
    ]


def find_data_file(
    spark: SparkSession, directory: str, suffix: str = ""
) -> tuple[str, int] | None:
    """Return the path and size of one data file in a directory, if any. The rest of the listing stays in the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if path.endswith(suffix) and not path.rpartition("/")[2].startswith(("_", ".")):
            return path, status.getLen()
    return None


def read_glob(
    spark: SparkSession,
    root: str,
    pattern: str | None,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the paths matching a glob under ``root``, or all of ``root``, with partition discovery.

    Returns an empty DataFrame if nothing matches.
    """
    if pattern is None:
        paths = [root] if exists(spark, root) else []
    else:
        paths = [f"{root}/{path}" for path in list_matching_paths(spark, root, pattern)]
    if not paths:
        return create_local_df(spark, schema)
    # Limit parallel file listing to one task per core rather than one per directory.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with using_settings(spark, listing_conf):
        return (
            spark.read.format(file_format)
            .schema(schema)
            .option("basePath", root)
            .load(paths)
        )
