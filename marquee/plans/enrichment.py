"""Jobs that enrich the merged chart using the label dimension."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS
from marquee.functions.timekeys import WAIT_SECONDS, due_at
from marquee.operators.dimension import to_dated_dimension
from marquee.operators.enrich import fill_as_of, find_restatements
from marquee.operators.film_days import filter_with_film_code
from marquee.periods import in_periods, list_periods
from marquee.plans.dimension import DayReader, recompute_dimension
from marquee.store.charts import ChartStore
from marquee.store.markers import ENRICH, MERGE, MarkerSnapshot
from marquee.store.scratch import ScratchSpace
from marquee.store.snapshots import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichReport:
    """The days ``enriched`` on request, ``restated`` as a result, or still ``pending`` an upstream merge."""

    enriched: list[str]
    restated: list[str]
    pending: list[str]


def make_day_reader(chart: DataFrame) -> DayReader:
    """Return a ``DayReader`` for a chart that is not partitioned by day."""
    return lambda days: chart.filter(in_periods(days))


def read_labels_or_seed(dimension: SnapshotTable, seed: DataFrame | None) -> DataFrame:
    """Read the dated dimension. If none is published, fall back to ``seed``, whose labels apply to all dates."""
    return (
        dimension.read()
        if seed is None or dimension.exists()
        else to_dated_dimension(seed)
    )


def enrich(
    read_merged: DayReader,
    merge_markers: DataFrame,
    store: ChartStore,
    days: Collection[str],
    seed: DataFrame | None = None,
    redo: bool = False,
) -> EnrichReport:
    """Enrich the ``days`` that are marked as merged, skipping up-to-date ones unless ``redo`` is set.

    A day that was merged again after its enrichment is stale and is reprocessed.
    """
    upstream = MarkerSnapshot(merge_markers)
    ready_days = upstream.done(MERGE).intersection(days)
    pending_days = sorted(set(days) - ready_days)
    if pending_days:
        log.warning(
            "%d days are still waiting for their merge, the first being %s",
            len(pending_days),
            pending_days[0],
        )
    if not redo:
        ready_days -= store.markers.progress().up_to_date(
            ENRICH, upstream.moments(MERGE)
        )
    restated_days = enrich_released_days(
        read_merged, store, ready_days, seed, upstream.unfinished(MERGE)
    )
    return EnrichReport(sorted(ready_days), restated_days, pending_days)


def enrich_released_days(
    read_merged: DayReader,
    store: ChartStore,
    days: Collection[str],
    seed: DataFrame | None = None,
    unmerged_days: set[str] | None = None,
) -> list[str]:
    """Merge ``days`` into the dimension (initialized from ``seed``) and write them with their labels filled.

    Days can be processed repeatedly and in any order. ``unmerged_days`` defaults to the days with an unfinished merge
    in the store's marker log. These are never read; their enriched rows, markers and contribution to the dimension
    are removed.

    Previously enriched days whose labels change as a result are also rewritten, and are returned. They are marked
    unfinished before the new dimension is published, so the next run picks them up after an interruption.
    """
    progress = store.markers.progress()
    started_days = progress.begun(ENRICH)
    unmerged_days = (
        progress.unfinished(MERGE) if unmerged_days is None else unmerged_days
    )
    retracted_days = started_days & unmerged_days
    days_to_write = (started_days - progress.done(ENRICH)).union(days) - unmerged_days
    if not days_to_write and not retracted_days:
        return []
    first_day = min(days_to_write | retracted_days)
    later_days = {
        day for day in started_days - days_to_write - retracted_days if day > first_day
    }

    old_labels = read_labels_or_seed(store.labels, seed)
    with ScratchSpace(old_labels.sparkSession) as scratch:
        new_labels = recompute_dimension(
            old_labels,
            read_merged,
            scratch,
            started_days,
            days_to_write,
            retracted_days,
            seed,
        )
        if later_days:
            new_labels = scratch.keep(new_labels)
            days_to_write.update(
                list_periods(
                    find_restatements(read_merged(later_days), old_labels, new_labels)
                )
            )
        with store.markers.writing(ENRICH, days_to_write, withheld=retracted_days):
            store.labels.publish(new_labels)
            store.enriched.clear(retracted_days)
            store.enriched.replace(
                fill_as_of(read_merged(days_to_write), store.labels.read()),
                days_to_write,
            )
    return sorted(days_to_write.difference(days))


def add_late_days(
    read_merged: DayReader,
    store: ChartStore,
    days: Collection[str],
    seed: DataFrame | None = None,
) -> DataFrame:
    """Enrich late-arriving ``days`` and return the film-days that were ``added`` or ``restated``.

    Consumers that have already read the later days can apply these changes to their copies.
    """
    old_labels = read_labels_or_seed(store.labels, seed)
    restated_days = enrich_released_days(read_merged, store, days, seed)
    restated = find_restatements(
        read_merged(restated_days), old_labels, store.labels.read()
    )
    added = (
        filter_with_film_code(store.enriched.read(days))
        .select("dt", FILM_KEY, *LABEL_COLUMNS)
        .distinct()
    )
    changes = restated.withColumn("change", lit("restated")).unionByName(
        added.withColumn("change", lit("added")), allowMissingColumns=True
    )
    return changes.select(
        "dt", FILM_KEY, "change", *restated.drop("dt", FILM_KEY).columns
    )


def split_days_by_lateness(markers: DataFrame) -> tuple[list[str], list[str]]:
    """Split merged days into on-time and late, based on whether their first marker met the consumer's deadline."""
    is_late = F.min("done_at") > due_at("dt", WAIT_SECONDS)
    days = sorted(
        markers.filter(col("dataset") == MERGE).groupBy("dt").agg(is_late).collect()
    )
    return [day for day, late in days if not late], [day for day, late in days if late]
