"""The marker log that signals to downstream jobs that a day is complete.

A marker is a row rather than an empty file, so markers can be joined, audited and read as a stream.
"""

import logging
import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, unix_micros

from marquee.schemas import MARKERS, STRING, schema_of
from marquee.session import create_local_df
from marquee.store.folders import WRITE_OPTIONS, exists

log = logging.getLogger(__name__)

INGEST = "ingest"
MERGE = "merge"
ENRICH = "enrich"
DIMENSION = "dimension"
_MARKER_LOG_SCHEMA = schema_of(MARKERS, fingerprint=STRING)


def start_marker_name(dataset: str) -> str:
    """Return the marker name for the start of a write to ``dataset``."""
    return f"{dataset}.open"


def withheld_marker_name(dataset: str) -> str:
    """Return the marker name for a finished write that intentionally leaves the day unpublished."""
    return f"{dataset}.withheld"


class MarkerSnapshot:
    """A point-in-time view of a marker table, holding the latest entry per dataset and day."""

    def __init__(self, markers: DataFrame):
        grouped = markers.to(_MARKER_LOG_SCHEMA).groupBy("dataset", "dt")
        latest = grouped.agg(
            F.max(unix_micros("done_at")), max_by("fingerprint", "done_at")
        ).collect()
        self._latest = {
            (dataset, day): timestamp for dataset, day, timestamp, _ in latest
        }
        self._fingerprints = {
            (dataset, day): fingerprint for dataset, day, _, fingerprint in latest
        }

    def moments(self, dataset: str) -> dict[str, int]:
        """Return the latest marker timestamp for each day, in microseconds since the Unix epoch."""
        return {
            day: timestamp
            for (name, day), timestamp in self._latest.items()
            if name == dataset
        }

    def unfinished(self, dataset: str) -> set[str]:
        """Return the days whose latest write started but has no completion marker."""
        done_at = self.moments(dataset)
        return {
            day
            for day, started_at in self.moments(start_marker_name(dataset)).items()
            if done_at.get(day, -1) < started_at
        }

    def done(self, dataset: str) -> set[str]:
        """Return the days that are complete and safe to read."""
        return set(self.moments(dataset)) - self.unfinished(dataset)

    def begun(self, dataset: str) -> set[str]:
        """Return the days whose rows readers may have seen: all days ever written, except those since withheld."""
        withheld_at = self.moments(withheld_marker_name(dataset))
        unfinished_days = self.unfinished(dataset)
        started_at = self.moments(start_marker_name(dataset))
        return self.done(dataset) | {
            day for day in unfinished_days if withheld_at.get(day, -1) < started_at[day]
        }

    def made_from(self, dataset: str, fingerprints: Mapping[str, str]) -> set[str]:
        """Return the completed days whose recorded input fingerprint matches ``fingerprints``."""
        completed_days = self.done(dataset).intersection(fingerprints)
        return {
            day
            for day in completed_days
            if self._fingerprints[dataset, day] == fingerprints[day]
        }

    def up_to_date(
        self, dataset: str, source_updated_at: Mapping[str, int]
    ) -> set[str]:
        """Return the completed days whose source has not changed since their write started.

        ``source_updated_at`` maps each day to the time its source last changed.
        """
        started_at = self.moments(dataset) | self.moments(start_marker_name(dataset))
        return {
            day
            for day in self.done(dataset)
            if started_at[day] >= source_updated_at.get(day, started_at[day])
        }


@dataclass(frozen=True)
class MarkerLog:
    """An append-only table of markers.

    Each dataset has its own directory, because producers and consumers run concurrently, and concurrent appends to
    one directory delete each other's temporary files.
    """

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Read all markers written so far."""
        if not exists(self.spark, self.root):
            return create_local_df(self.spark, _MARKER_LOG_SCHEMA)
        return self.spark.read.schema(_MARKER_LOG_SCHEMA).parquet(
            self.root, recursiveFileLookup=True
        )

    def stream(self, dataset: str) -> DataFrame:
        """Stream a dataset's completion and withheld markers. The glob lets the stream start before any exist."""
        return self.spark.readStream.schema(MARKERS).parquet(
            f"{self.root}/{dataset}/*.parquet"
        )

    def progress(self) -> MarkerSnapshot:
        """Return a snapshot of the current state of every dataset and day."""
        return MarkerSnapshot(self.read())

    def mark(
        self,
        dataset: str,
        days: Collection[str],
        withheld: Collection[str] = (),
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Mark ``days`` of ``dataset`` complete and record the ``withheld`` days as still incomplete, in one write.

        ``fingerprints`` maps each day to the fingerprint of the input it was built from.
        """
        now_micros, fingerprints = time.time_ns() // 1000, fingerprints or {}
        rows = [
            (dataset, day, now_micros, fingerprints.get(day)) for day in sorted(days)
        ]
        rows += [
            (withheld_marker_name(dataset), day, now_micros, None)
            for day in sorted(withheld)
        ]
        if rows:
            markers = create_local_df(self.spark, _MARKER_LOG_SCHEMA, rows)
            markers.coalesce(1).write.mode("append").options(**WRITE_OPTIONS).parquet(
                f"{self.root}/{dataset}"
            )

    def withdraw(self, dataset: str, days: Collection[str]) -> None:
        """Mark ``days`` of ``dataset`` incomplete, invalidating completion markers from earlier runs."""
        self.mark(start_marker_name(dataset), days)

    @contextmanager
    def writing(
        self, dataset: str, days: Collection[str], withheld: Collection[str] = ()
    ) -> Iterator[None]:
        """Mark ``days`` incomplete on entry and complete if the block succeeds. ``withheld`` days stay incomplete.

        Without the first step, an earlier run's marker would make a day partially written by a rerun look complete.
        """
        self.withdraw(dataset, {*days, *withheld})
        yield
        self.mark(dataset, days, withheld)
        log.info("%s is done for %d periods", dataset, len(days))
