"""Load the feed into the merged chart: fetch, ingest, validate, merge and write completion markers."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame

from marquee.functions.slices import SLICES
from marquee.operators.merge import merge_slices
from marquee.periods import in_periods, list_periods
from marquee.session import cached, using_settings
from marquee.sources.feed import MAX_TRIES, Fetcher, request_results
from marquee.sources.responses import (
    RECORD_PATH,
    compute_daily_completeness,
    compute_daily_fingerprints,
    is_usable,
    to_landed_chart,
    latest_usable_responses,
    validate_responses,
    clear_parsed_bodies,
)
from marquee.store.charts import ChartStore
from marquee.store.markers import INGEST, MERGE, MarkerSnapshot
from marquee.store.partitioned import BatchLog

log = logging.getLogger(__name__)

# The raw chart has one file per day and slice. With Spark's default 4 MB open cost, file count rather than size would
# determine the number of read tasks, each of which opens a shuffle file for every partition.
_PACK_SMALL_FILES = {"spark.sql.files.openCostInBytes": "256k"}


@dataclass(frozen=True)
class LoadReport:
    """Load status of the requested days. ``absent`` days had no responses and were left unchanged."""

    complete: list[str]
    incomplete: list[str]
    absent: list[str]


def fetch_unmerged_days(
    fetch: Fetcher,
    markers: DataFrame,
    days: Collection[str],
    response_log: BatchLog,
    record_path: str = RECORD_PATH,
) -> DataFrame:
    """Fetch all slices for days not marked as merged, and return the result of each request.

    Every attempt, including failures, is appended to ``response_log`` so other jobs can be rerun without the service.
    """
    attempts = fetch(
        sorted(set(days) - MarkerSnapshot(markers).done(MERGE)), SLICES, MAX_TRIES
    )
    response_log.add(attempts, uuid4().hex)
    return request_results(attempts, record_path)


def land(
    validated: DataFrame, store: ChartStore, only_complete: bool = False
) -> tuple[list[str], list[str]]:
    """Overwrite the raw chart for the days in ``validated``, and return the complete and incomplete days.

    ``validated`` must contain all responses received for those days.
    """
    statuses = compute_daily_completeness(validated).collect()
    complete = {status.dt: status.fingerprint for status in statuses if status.complete}
    incomplete = sorted(status.dt for status in statuses if not status.complete)
    partial_days = [] if only_complete else incomplete
    days = [*complete, *partial_days]
    store.rejected.replace(validated.filter(~is_usable()), [*complete, *incomplete])
    store.markers.withdraw(INGEST, days)
    store.raw.replace(
        to_landed_chart(latest_usable_responses(validated.filter(in_periods(days)))).to(
            store.raw.schema
        ),
        days,
    )
    store.markers.mark(
        INGEST, list(complete), withheld=partial_days, fingerprints=complete
    )
    if incomplete:
        log.warning("incomplete days, not published: %s", ", ".join(incomplete))
    return sorted(complete), incomplete


def ingest(
    responses: DataFrame,
    store: ChartStore,
    days: Collection[str],
    record_path: str = RECORD_PATH,
    only_complete: bool = False,
) -> LoadReport:
    """Overwrite ``days`` in the raw chart with the latest usable response to each request.

    Unusable responses are quarantined with a rejection reason. Only complete days are marked as ingested. With
    ``only_complete``, incomplete days keep their data, so a reload never replaces a complete day with a partial one.
    """
    if not days:
        return LoadReport([], [], [])
    with cached(
        clear_parsed_bodies(
            validate_responses(responses.filter(in_periods(days)), record_path)
        )
    ) as validated:
        complete, incomplete = land(validated, store, only_complete)
    return LoadReport(
        complete, incomplete, absent=sorted(set(days).difference(complete, incomplete))
    )


def ingest_changed(
    responses: DataFrame,
    store: ChartStore,
    days: Collection[str],
    record_path: str = RECORD_PATH,
    only_complete: bool = False,
) -> LoadReport:
    """Like ``ingest``, but skip days whose responses are unchanged since they were last ingested.

    Unless ``only_complete`` is set, as in a reload, an ingested day whose responses have expired counts as complete.
    """
    progress = store.markers.progress()
    unchanged = set()
    if landed := progress.done(INGEST).intersection(days):
        fingerprints = dict(
            compute_daily_fingerprints(responses.filter(in_periods(landed))).collect()
        )
        unchanged = progress.made_from(INGEST, fingerprints).union(
            () if only_complete else landed - set(fingerprints)
        )
    report = ingest(responses, store, set(days) - unchanged, record_path, only_complete)
    return LoadReport(
        sorted(unchanged.union(report.complete)), report.incomplete, report.absent
    )


def import_raw_chart(raw: DataFrame, store: ChartStore) -> list[str]:
    """Import an external raw chart, mark its days as ready to merge, and return those days."""
    days = list_periods(raw)
    with store.markers.writing(INGEST, days):
        store.raw.replace(raw.to(store.raw.schema), days)
    return days


def merge(
    raw: DataFrame, store: ChartStore, days: Collection[str] | None = None
) -> list[str]:
    """Overwrite ``days`` (default: all days in ``raw``) in the merged chart, mark them as merged and return them.

    Extra columns are also written, whether or not the schema in ``store`` declares them.
    """
    days = list_periods(raw) if days is None else sorted(days)
    if days:
        with using_settings(raw.sparkSession, _PACK_SMALL_FILES):
            merged = merge_slices(raw.filter(in_periods(days)), by_day=True)
            with store.markers.writing(MERGE, days):
                replace(store.merged.widened(merged.schema), rebalance=False).replace(
                    merged, days
                )
    return days


def merge_landed(store: ChartStore, days: Collection[str]) -> None:
    """Merge any of ``days`` ingested since their last merge, and clear those that are no longer complete."""
    progress = store.markers.progress()
    if retracted := progress.begun(MERGE).intersection(
        days, progress.unfinished(INGEST)
    ):
        with store.markers.writing(MERGE, [], withheld=retracted):
            store.merged.clear(retracted)
    unmerged = progress.done(INGEST).intersection(days) - progress.up_to_date(
        MERGE, progress.moments(INGEST)
    )
    merge(store.raw.read(unmerged), store, unmerged)


def load_days(
    responses: DataFrame,
    store: ChartStore,
    days: Collection[str],
    redo: bool = False,
    record_path: str = RECORD_PATH,
) -> LoadReport:
    """Ingest ``days``, then merge those that have all five slices and mark them complete.

    On restart, each day resumes from its first unfinished stage. A finished day is reloaded if it has new
    responses, for example when provisional figures are revised, or if ``redo`` is set.
    """
    report = (ingest if redo else ingest_changed)(responses, store, days, record_path)
    merge_landed(store, report.complete + report.incomplete)
    return report
