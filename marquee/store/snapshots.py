"""Snapshot tables that are fully replaced by publishing a new version.

Spark cannot overwrite a directory that the same job reads: it would delete the input before reading it. Each
version is therefore written to its own directory, and is published once its ``_SUCCESS`` file exists.
"""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.schemas import INT, schema_of
from marquee.session import create_local_df
from marquee.store.folders import WRITE_OPTIONS, list_matching_paths

log = logging.getLogger(__name__)


class CorruptSnapshotError(RuntimeError):
    """Raised when a published version is unreadable or does not match the table's schema."""


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table. Readers never see a partially written version, and earlier versions stay readable."""

    spark: SparkSession
    root: str
    schema: StructType

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return self._numbers("version=*/_SUCCESS")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame:
        """Read a published version. Defaults to the latest, or to an empty DataFrame if none exists yet.

        A corrupt version raises an error rather than reading as empty, which the next job would publish as valid data.
        """
        published_versions = self.versions()
        if version is None and not published_versions:
            return create_local_df(self.spark, self.schema)
        if version is not None and version not in published_versions:
            raise LookupError(f"{self.root} has no published version {version}")
        path = self._path(published_versions[-1] if version is None else version)
        try:
            df = self.spark.read.options(
                ignoreCorruptFiles=False, ignoreMissingFiles=False
            ).parquet(path)
        except (PySparkException, Py4JJavaError) as exc:
            raise CorruptSnapshotError(f"{path} is published but unreadable") from exc
        if df.schema.simpleString() != self.schema.simpleString():
            raise CorruptSnapshotError(
                f"{path} holds {df.schema.simpleString()}, not {self.schema.simpleString()}"
            )
        return df

    def history(self) -> DataFrame:
        """Read all published versions, with an added ``version`` column."""
        schema = schema_of(self.schema, version=INT)
        paths = [self._path(version) for version in self.versions()]
        if not paths:
            return create_local_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. ``df`` may be derived from the current version."""
        version = max(self._numbers("version=*"), default=0) + 1
        writer = (
            df.select(self.schema.names).to(self.schema).write.options(**WRITE_OPTIONS)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(version)
        )
        log.info("published version %d of %s", version, self.root)
        return version

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def _numbers(self, pattern: str) -> list[int]:
        version_dirs = (
            path.split("/")[0]
            for path in list_matching_paths(self.spark, self.root, pattern)
        )
        return sorted(
            int(version_dir.removeprefix("version=")) for version_dir in version_dirs
        )
