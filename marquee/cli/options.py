"""Shared CLI utilities: exit codes, common options and command registration."""

import logging
from argparse import Namespace
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from enum import IntEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.periods import day_range, hour_range
from marquee.schemas import FILM_LABELS
from marquee.sources.responses import RECORD_PATH
from marquee.store.charts import ChartStore

log = logging.getLogger(__name__)


class Status(IntEnum):
    """Exit code of a command."""

    DONE = 0
    FAILED = 1
    WAITING = 3


Job = Callable[[SparkSession, Namespace], Status | None]
Option = tuple[str, dict[str, Any]]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Build an ``argparse`` argument specification."""
    return name, {"help": help_text, **kwargs}


@dataclass
class CommandGroup:
    """A registry of commands. Each command takes its name and help text from its function's name and docstring."""

    _declared: list[tuple[Job, tuple[Option, ...]]] = field(default_factory=list)

    def taking(self, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated function as a command with ``options``."""

        def register(job: Job) -> Job:
            self._declared.append((job, options))
            return job

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for job, options in self._declared:
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
            )
            parser.set_defaults(job=job)
            for name, kwargs in options:
                parser.add_argument(name, **kwargs)


_END_DAY_OPTION = option(
    "end", "day after the last; without it, only the first day is covered", nargs="?"
)
DAY_RANGE_OPTIONS = (
    option("start", "first day, as yyyy-MM-dd or yyyyMMdd"),
    _END_DAY_OPTION,
)
OPTIONAL_DAY_RANGE_OPTIONS = (
    option(
        "start", "first day, as yyyy-MM-dd or yyyyMMdd; by default all days", nargs="?"
    ),
    _END_DAY_OPTION,
)
OPTIONAL_HOUR_RANGE_OPTIONS = (
    option("start", "first Seoul hour, as yyyyMMddHH; by default all hours", nargs="?"),
    option(
        "end",
        "hour after the last; without it, only the first hour is covered",
        nargs="?",
    ),
)
STORE_OPTIONS = (
    option("--store", "folder of the chart tables", required=True),
    option(
        "--extra-columns",
        "further chart columns to carry, such as 'genre string, show_cnt int'",
    ),
)
OUT_OPTION = option("--out", "folder to write to", required=True)
DUMPS_OPTION = option(
    "--dumps", "folder with the text files hour=yyyyMMddHH/*", required=True
)
SEED_LABELS_OPTION = option(
    "--labels", "Parquet table of film labels with which a new dimension starts"
)
RECORD_PATH_OPTION = option(
    "--record-path", "where a response's JSON holds its records", default=RECORD_PATH
)


def get_requested_days(args: Namespace) -> list[str] | None:
    """Return the days requested on the command line, or None for all days."""
    return day_range(args.start, args.end) if args.start else None


def get_requested_hours(args: Namespace) -> list[str] | None:
    """Return the hours requested on the command line, or None for all hours."""
    return hour_range(args.start, args.end) if args.start else None


def open_store(spark: SparkSession, args: Namespace) -> ChartStore:
    """Open the chart tables under ``--store``."""
    return ChartStore.at(
        spark,
        args.store,
        StructType.fromDDL(args.extra_columns) if args.extra_columns else None,
    )


def read_seed_labels(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the seed labels from ``--labels``, or return None if the option is not set."""
    return spark.read.schema(FILM_LABELS).parquet(args.labels) if args.labels else None


def split_days_by_completion(
    store: ChartStore, dataset: str, days: Collection[str] | None
) -> tuple[set[str], set[str]]:
    """Split ``days`` into (completed, pending) using the markers for ``dataset``. None selects all completed days."""
    completed_days = store.markers.progress().done(dataset)
    requested_days = completed_days if days is None else set(days)
    return requested_days & completed_days, requested_days - completed_days


def report_pending_periods(periods: Collection[str], dependency: str) -> Status:
    """Log the ``periods`` still waiting for ``dependency`` and return WAITING, or DONE if there are none."""
    if not periods:
        return Status.DONE
    log.warning("still waiting for %s: %s", dependency, ", ".join(sorted(periods)))
    return Status.WAITING
