"""Streaming jobs driven by completion markers. They watch markers because a rerun renames the data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.labels import FILM_KEY
from marquee.operators.dimension import merge_chart_labels
from marquee.periods import in_periods, list_periods
from marquee.plans.dimension import DayReader, recompute_dimension
from marquee.plans.enrichment import enrich_released_days, read_labels_or_seed
from marquee.schemas import TIMESTAMP, LONG, STRING, schema_of
from marquee.session import cached
from marquee.store.charts import ChartStore
from marquee.store.markers import MERGE
from marquee.store.partitioned import PartitionedTable
from marquee.store.scratch import ScratchSpace
from marquee.store.snapshots import SnapshotTable
from marquee.streaming.batches import StreamConfig

DAILY_SUMMARY_SCHEMA = schema_of(
    dt=STRING, first_done_at=TIMESTAMP, row_count=LONG, films=LONG, audience=LONG
)


def _filter_merge_markers(markers: DataFrame) -> DataFrame:
    return markers.filter(col("dataset") == MERGE)


def _compute_daily_totals(chart: DataFrame) -> DataFrame:
    film_totals = chart.groupBy("dt", FILM_KEY).agg(
        count("*").alias("rows"), F.max("audi_cnt").alias("audience")
    )
    return film_totals.groupBy("dt").agg(
        F.sum("rows").alias("row_count"),
        count(FILM_KEY).alias("films"),
        F.sum(when(col(FILM_KEY).isNotNull(), col("audience"))).alias("audience"),
    )


def summarise_new_days(
    markers: DataFrame,
    read_days: DayReader,
    table: PartitionedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Write each day's row, film and audience counts when its merge marker arrives. State is one row per day."""

    def write_summary(batch: DataFrame, _: int) -> None:
        with cached(batch):
            days = list_periods(batch)
            table.replace(
                batch.join(_compute_daily_totals(read_days(days)), "dt", "left").fillna(
                    0
                ),
                days,
            )

    return config.each_batch(
        _filter_merge_markers(markers)
        .groupBy("dt")
        .agg(F.min("done_at").alias("first_done_at")),
        write_summary,
    )


def stream_dimension_updates(
    markers: DataFrame,
    read_days: DayReader,
    dimension: SnapshotTable,
    config: StreamConfig,
    seed: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert each merged day's labels into a dated dimension initialized from ``seed``, publishing after each batch."""

    def upsert_labels(batch: DataFrame, _: int) -> None:
        days = list_periods(batch)
        if days or not dimension.exists():
            dimension.publish(
                merge_chart_labels(
                    read_labels_or_seed(dimension, seed), read_days(days)
                )
            )

    return config.each_batch(_filter_merge_markers(markers), upsert_labels)


def stream_dimension_from_store(
    store: ChartStore,
    dimension: SnapshotTable,
    config: StreamConfig,
    seed: DataFrame | None = None,
) -> StreamingQuery:
    """Update the dimension like ``stream_dimension_updates``, for a store whose days may be re-merged or withheld.

    Values sourced only from a day's superseded rows are retracted, and days with an incomplete merge are never read.
    """

    def update_dimension(batch: DataFrame, _: int) -> None:
        days = set(list_periods(batch))
        if not days and dimension.exists():
            return
        current_labels = read_labels_or_seed(dimension, seed)
        done_days = store.markers.progress().done(MERGE)
        with ScratchSpace(dimension.spark) as scratch:
            dimension.publish(
                recompute_dimension(
                    current_labels,
                    store.merged.read,
                    scratch,
                    done_days | days,
                    days & done_days,
                    days - done_days,
                    seed,
                )
            )

    return config.each_batch(store.markers.stream(MERGE), update_dimension)


def stream_enrichment(
    markers: DataFrame,
    read_merged: DayReader,
    store: ChartStore,
    config: StreamConfig,
    seed: DataFrame | None = None,
    days: list[str] | None = None,
) -> StreamingQuery:
    """Enrich each merged day (limited to ``days`` if given) when its marker arrives, restating affected later days.

    A marker that withholds a merged day also triggers a micro-batch, which retracts that day.
    """

    def enrich_batch(batch: DataFrame, _: int) -> None:
        enrich_released_days(read_merged, store, list_periods(batch), seed)

    merge_markers = _filter_merge_markers(markers)
    return config.each_batch(
        merge_markers if days is None else merge_markers.filter(in_periods(days)),
        enrich_batch,
    )
