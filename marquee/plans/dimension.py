"""Jobs that publish a film dimension."""

from collections.abc import Callable, Collection
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS
from marquee.functions.timekeys import month_key
from marquee.operators.dimension import (
    to_dated_dimension,
    diff_dimensions,
    get_earliest_labels,
    merge_chart_labels,
    retract_days,
    get_latest_labels,
    find_regressed_films,
    upsert,
)
from marquee.operators.skew import broadcast_if_small
from marquee.periods import list_periods
from marquee.schemas import INT, STRING, schema_of
from marquee.session import create_local_df
from marquee.store.partitioned import MONTHLY, PartitionedTable
from marquee.store.scratch import ScratchSpace
from marquee.store.snapshots import SnapshotTable

Mode = Literal["create", "append"]
# Returns the rows for the given days, like the ``read`` method of a table partitioned by day.
DayReader = Callable[[Collection[str]], DataFrame]


def update_dimension(
    enriched: PartitionedTable,
    dimension: SnapshotTable,
    days: Collection[str],
    mode: Mode | None = None,
) -> Mode:
    """Load the enriched ``days`` into the dimension and return the mode used.

    ``create`` builds the dimension from scratch. ``append`` inserts new films and fills null labels, but never
    overwrites an existing label. The default is ``create`` if no version has been published, otherwise ``append``.
    """
    mode = mode or ("append" if dimension.exists() else "create")
    if mode not in ("create", "append"):
        raise ValueError(f"mode is 'create' or 'append', not {mode!r}")
    if mode == "append" and not dimension.exists():
        raise FileNotFoundError(f"{dimension.root} holds no dimension to append to")
    incoming_labels = get_earliest_labels(enriched.read(days))
    dimension.publish(
        incoming_labels
        if mode == "create"
        else upsert(dimension.read(), incoming_labels)
    )
    return mode


def recompute_dimension(
    dimension: DataFrame,
    read_days: DayReader,
    scratch: ScratchSpace,
    processed_days: set[str],
    incoming_days: set[str],
    retracted_days: set[str],
    seed: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update a dated dimension built from ``processed_days``, adding or replacing the contribution of
    ``incoming_days`` and removing that of ``retracted_days``.

    Other days are reread only for films that lost a label or their first day. Films with no remaining data are
    dropped unless they are in ``seed``.
    """
    changed_days = processed_days & (incoming_days | retracted_days)
    if not changed_days:
        return merge_chart_labels(dimension, read_days(incoming_days))
    updated = scratch.keep(
        merge_chart_labels(
            retract_days(dimension, changed_days), read_days(incoming_days)
        )
    )
    affected = scratch.keep(find_regressed_films(dimension, updated))
    if affected.isEmpty():
        return updated
    affected = broadcast_if_small(affected)
    first_day = min(changed_days)
    history = read_days(
        {day for day in processed_days - changed_days if day > first_day}
    ).join(affected, FILM_KEY, "left_semi")
    orphaned = updated.filter(coalesce("first_dt", *LABEL_COLUMNS).isNull()).join(
        affected, FILM_KEY, "left_semi"
    )
    if seed is not None:
        orphaned = orphaned.join(seed, FILM_KEY, "left_anti")
    return merge_chart_labels(updated.join(orphaned, FILM_KEY, "left_anti"), history)


def rebuild(
    chart: DataFrame, dimension: SnapshotTable, seed: DataFrame | None = None
) -> None:
    """Rebuild and publish the dated dimension from ``seed`` and ``chart`` only. Required when the seed changes."""
    dimension.publish(
        get_earliest_labels(chart)
        if seed is None
        else merge_chart_labels(to_dated_dimension(seed), chart)
    )


def merge_labels(
    chart: DataFrame, dimension: SnapshotTable, newest_wins: bool = False
) -> DataFrame:
    """Upsert the chart's labels into the dimension, publish it, and return it with each film's ``change``.

    By default, stored labels take precedence and only nulls are filled. With ``newest_wins``, the chart's latest
    labels overwrite them, which corrects films that have been reclassified.
    """
    previous = dimension.read()
    merged = (
        upsert(previous, get_latest_labels(chart), "incoming")
        if newest_wins
        else upsert(previous, get_earliest_labels(chart))
    )
    published = dimension.read(dimension.publish(merged))
    return upsert(previous, published, "incoming")


def diff_versions(
    dimension: SnapshotTable, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the changes from ``old_version`` to ``new_version`` (default: latest)."""
    return diff_dimensions(dimension.read(old_version), dimension.read(new_version))


def publish_by_month(chart: DataFrame, dimension: SnapshotTable) -> DataFrame:
    """Upsert the chart's labels, publishing one version per month, and return ``month_key`` and ``version``.

    The chart is aggregated by film and month in one pass, so each version costs only a merge of two dimensions.
    """
    monthly_labels = get_earliest_labels(chart, month_key().alias("month_key"))
    with ScratchSpace(dimension.spark) as scratch:
        staging_table = PartitionedTable(
            dimension.spark, scratch.path(), monthly_labels.schema, MONTHLY
        )
        staging_table.replace(monthly_labels)
        versions = [
            (
                month,
                dimension.publish(
                    upsert(dimension.read(), staging_table.read([month]))
                ),
            )
            for month in list_periods(chart, month_key())
        ]
    return create_local_df(
        dimension.spark, schema_of(month_key=STRING, version=INT), versions
    )
