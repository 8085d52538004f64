"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from itertools import count
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.store.folders import WRITE_OPTIONS, resolve_hadoop_path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/marquee-{purpose}-{uuid4().hex}"


class ScratchSpace:
    """Context manager for intermediate tables that truncate lineage, survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def path(self) -> str:
        """Return a new path inside the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that scans the written files."""
        path = self.path()
        df.write.options(**WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Recursively delete the scratch directory, which this instance owns exclusively."""
        file_system, scratch_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


_persistent_scratch_spaces: list[ScratchSpace] = []


def create_persistent_scratch(spark: SparkSession) -> ScratchSpace:
    """Create scratch space for tables that back a lazy result. It is retained until ``remove_persistent_scratch``."""
    scratch = ScratchSpace(spark)
    _persistent_scratch_spaces.append(scratch)
    return scratch


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in persistent scratch space so a plan can reuse it without recomputing it."""
    return create_persistent_scratch(df.sparkSession).keep(df)


def remove_persistent_scratch() -> None:
    """Delete this process's persistent scratch spaces. Call it once the results have been written or read."""
    while _persistent_scratch_spaces:
        _persistent_scratch_spaces.pop().remove()
