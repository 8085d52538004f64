"""Store daily film sketches so that distinct counts over any date range do not need to scan the chart."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from marquee.periods import in_periods
from marquee.reports.estimates import FILM_SKETCHES, build_film_sketches
from marquee.session import using_settings
from marquee.store.partitioned import PartitionedTable

# By default, a task falls back to sort-based aggregation above 128 groups. 4096 sketches take at most 64 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def store_film_sketches(
    raw: DataFrame, root: str, days: Collection[str] | None = None
) -> PartitionedTable:
    """Overwrite the sketches for ``days`` (default: all) and return the sketch table."""
    table = PartitionedTable(raw.sparkSession, root, FILM_SKETCHES)
    with using_settings(raw.sparkSession, _SKETCH_AGG_SETTINGS):
        table.replace(
            build_film_sketches(raw if days is None else raw.filter(in_periods(days))),
            days,
        )
    return table
