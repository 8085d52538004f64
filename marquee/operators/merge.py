"""Merge a day's five overlapping slices into one ranked chart, or explode a chart back into slices."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, when

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS
from marquee.functions.slices import SLICES, Slice, get_implied_labels, get_slice_name
from marquee.operators.ranking import Ranking
from marquee.operators.skew import (
    route_by_period_size,
    with_group_aggregates,
    with_window_aggregates,
)
from marquee.store.scratch import keep

# Slice-specific columns, whose values differ between slices for the same film and day.
SLICE_COLUMNS = ("slice_name", "rnum", "chart_rank", "rank_inten", "sales_share")
_LANDING_COLUMNS = ("request_id", "response_id", "extra_members")
_CHART_RANKING = Ranking("dt", "audi_cnt", {"rnum": "average", "chart_rank": "average"})


def tag_slice(df: DataFrame) -> DataFrame:
    """Derive the slice name and its implied labels from ``url_param``, since feed records do not include them."""
    tagged = df.withColumn("slice_name", get_slice_name(col("url_param")))
    return tagged.withColumns(get_implied_labels(col("slice_name")))


def union_slices(slices: Iterable[DataFrame]) -> DataFrame:
    """Union slices by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), slices)


def explode_slices(df: DataFrame, slices: Sequence[Slice] = SLICES) -> DataFrame:
    """Emit each row once per matching slice in a single pass, with the slice name in ``filter_name``."""
    slice_names = array_compact(
        array(*(when(spec.admits(), spec.name) for spec in slices))
    )
    return df.select(explode(slice_names).alias("filter_name"), "*")


def drop_slice_columns(raw: DataFrame) -> DataFrame:
    """Drop slice-specific columns and ingestion metadata."""
    return raw.drop(*SLICE_COLUMNS, *_LANDING_COLUMNS)


def propagate_labels(
    df: DataFrame,
    key: str = FILM_KEY,
    labels: Sequence[str] = LABEL_COLUMNS,
    small_days: bool = False,
) -> DataFrame:
    """Fill each null label with its minimum value for the same film and day.

    Non-null values are preserved, so conflicts remain visible. Rows without a film code are unchanged. Set
    ``small_days`` to skip hot key detection when every day is known to fit in one task.
    """
    if not labels:
        return df
    min_labels = {f"_least_{label}": F.min(label) for label in labels}
    filled = {
        label: coalesce(label, min_col)
        for label, min_col in zip(labels, min_labels, strict=True)
    }
    with_aggregates = with_window_aggregates if small_days else with_group_aggregates
    # Put the film key first because sorting is fastest with a high-cardinality leading key.
    return (
        with_aggregates(df, [key, "dt"], **min_labels)
        .withColumns(filled)
        .drop(*min_labels)
    )


def merge_slices(
    raw: DataFrame,
    key: str = FILM_KEY,
    labels: Sequence[str] = LABEL_COLUMNS,
    by_day: bool = False,
) -> DataFrame:
    """Merge slices into one ranked chart per day. Extra columns are preserved and included in deduplication.

    Propagating labels makes a film's rows identical, so they deduplicate to one. Rows with conflicting titles,
    counts or labels are all kept. ``rnum`` and ``chart_rank`` are both set to the rank within the day by
    descending audience. With ``by_day``, each day ends up in as few partitions as its size allows, so it can be
    written without another shuffle.
    """

    def merge_small_days(df: DataFrame) -> DataFrame:
        """Propagate labels, deduplicate and rank. The input is partitioned by day, so no further shuffle is needed."""
        return _CHART_RANKING.in_one_task(
            propagate_labels(df, key, labels, small_days=True).distinct()
        )

    def merge_large_days(df: DataFrame) -> DataFrame:
        ranked = _CHART_RANKING.across_tasks(
            keep(propagate_labels(df, key, labels).distinct())
        )
        return ranked.hint("rebalance", "dt") if by_day else ranked

    return route_by_period_size(
        drop_slice_columns(raw), "dt", merge_small_days, merge_large_days
    )
