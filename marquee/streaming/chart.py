"""Streaming jobs for feed responses and raw chart rows.

Ingestion, merging and enrichment are chained through the store's markers, so each can run as a stream or a batch job.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.merge import drop_slice_columns
from marquee.periods import in_periods, list_periods
from marquee.plans.chart_load import land, merge, merge_landed
from marquee.schemas import TIMESTAMP, INT, LONG, STRING, schema_of
from marquee.sources.responses import (
    RECORD_PATH,
    combined_outcomes,
    day_readiness,
    request_outcomes,
    validate_responses,
    without_superseded_records,
    clear_parsed_bodies,
)
from marquee.store.charts import ChartStore
from marquee.store.markers import INGEST, MERGE
from marquee.store.partitioned import PartitionedTable
from marquee.streaming.batches import (
    DailyTableRefresher,
    StreamConfig,
    merge_batch_into_state,
)
from marquee.streaming.markers import stream_enrichment

READINESS_SCHEMA = schema_of(
    dt=STRING,
    slices=INT,
    requests=LONG,
    open_requests=LONG,
    failed_tries=LONG,
    ready_at=TIMESTAMP,
)


def ingest_responses(
    responses: DataFrame,
    store: ChartStore,
    config: StreamConfig,
    record_path: str = RECORD_PATH,
) -> StreamingQuery:
    """Ingest the latest valid response per request into the raw chart, writing data and markers as the batch job does."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        validated_df = clear_parsed_bodies(validate_responses(batch, record_path))
        days, state_df = merge_batch_into_state(
            validated_df, batch_id, config, without_superseded_records
        )
        if days:
            land(state_df, store)

    return config.each_batch(responses, ingest_batch)


def merge_landed_days(store: ChartStore, config: StreamConfig) -> StreamingQuery:
    """Merge each day and mark it done when its ingest marker arrives. Retract days that have become incomplete."""
    return config.each_batch(
        store.markers.stream(INGEST),
        lambda batch, _: merge_landed(store, list_periods(batch)),
    )


def run_chart_streams(
    responses: DataFrame,
    store: ChartStore,
    config: StreamConfig,
    seed: DataFrame | None = None,
    days: Collection[str] | None = None,
    record_path: str = RECORD_PATH,
) -> None:
    """Ingest, merge and enrich the responses for ``days`` (all by default) as three chained streaming queries.

    With ``availableNow`` the stages run sequentially. With a processing-time trigger they run concurrently until one fails.
    """
    selected_responses = (
        responses if days is None else responses.filter(in_periods(days))
    )
    stages = {
        "land": lambda stage_config: ingest_responses(
            selected_responses, store, stage_config, record_path
        ),
        "merge": lambda stage_config: merge_landed_days(store, stage_config),
        "enrich": lambda stage_config: stream_enrichment(
            store.markers.stream(MERGE), store.merged.read, store, stage_config, seed
        ),
    }
    queries = []
    try:
        for stage_name, start_stage in stages.items():
            queries.append(
                start_stage(replace(config, folder=f"{config.folder}/{stage_name}"))
            )
            if not config.every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def track_readiness(
    responses: DataFrame,
    table: PartitionedTable,
    config: StreamConfig,
    record_path: str = RECORD_PATH,
) -> StreamingQuery:
    """Maintain one row per day recording whether, and when, all of its requests were fulfilled."""

    def compute_outcomes(batch: DataFrame) -> DataFrame:
        return request_outcomes(validate_responses(batch, record_path))

    return config.each_batch(
        responses,
        DailyTableRefresher(
            config, table, compute_outcomes, combined_outcomes, day_readiness
        ),
    )


def merge_raw_stream(
    raw_df: DataFrame, store: ChartStore, config: StreamConfig
) -> StreamingQuery:
    """Maintain the merged chart. One new row can shift every rank, so affected days are re-merged and marked again."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        days, listings = merge_batch_into_state(
            drop_slice_columns(batch), batch_id, config, DataFrame.distinct
        )
        merge(listings, store, days)

    return config.each_batch(raw_df, merge_batch)
