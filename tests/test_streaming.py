"""Test each stream on edge-case data delivered in out-of-order batches, with restarts and a batch replay."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators.dimension import select_labels
from marquee.plans.backfill import backfill
from marquee.plans.chart_load import merge
from marquee.plans.enrichment import make_day_reader
from marquee.plans.status import OK_MESSAGES, Outbox
from marquee.queries import CHART_YEAR, charts_sql, feed_sql, streams, streams_sql
from marquee.sources.tables import TABLES, read_table, stream_files
from marquee.store.charts import ChartStore
from marquee.store.markers import ENRICH, MERGE
from marquee.store.partitioned import PartitionedTable
from marquee.store.snapshots import SnapshotTable
from marquee.streaming import chart, hourly, markers
from marquee.streaming.batches import StreamConfig, merge_batch_into_state
from tests.compare import assert_matches_sql
from tests.faults import InjectedFailure
from tests.rows import (
    BOTH_DAYS,
    CHART_COLUMNS,
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    TWO_DAYS_ENRICHED,
    TWO_DAYS_MERGED,
    make_complete_responses,
    to_multiset,
    list_data_files,
    make_response,
    table,
    write_parquet_file,
)

StreamStarter = Callable[[DataFrame, StreamConfig], StreamingQuery]


class FailBeforeCommit(StreamConfig):
    """Stream config that processes a micro-batch and fails before committing it, forcing a replay on restart."""

    def each_batch(self, stream, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InjectedFailure("on purpose")

        return super().each_batch(stream, process_and_fail)


@pytest.fixture
def feed(spark, odd_tables, tmp_path) -> Callable[[str, StreamStarter], None]:
    def stream_in_three_batches(table_name: str, start_query: StreamStarter) -> None:
        arrow_table = pq.read_table(Path(odd_tables, f"{table_name}.parquet"))
        source_dir = tmp_path / "source"
        source_dir.mkdir()

        def run_stream(config_cls: type[StreamConfig]) -> None:
            start_query(
                stream_files(spark, str(source_dir), TABLES[table_name]),
                config_cls(str(tmp_path / "progress")),
            ).awaitTermination()

        for part in range(3):
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))),
                source_dir / f"{part}.parquet",
            )
            if part == 1:
                with pytest.raises(StreamingQueryException, match="on purpose"):
                    run_stream(FailBeforeCommit)
            run_stream(StreamConfig)

    return stream_in_three_batches


@pytest.fixture
def by_day(spark, tmp_path) -> Callable[..., PartitionedTable]:
    return lambda schema: PartitionedTable(spark, str(tmp_path / "table"), schema)


@pytest.fixture
def store(spark, tmp_path) -> ChartStore:
    return ChartStore.at(spark, str(tmp_path / "store"))


def test_response_ingestion(feed, store, odd_tables):
    feed(
        "chart_responses",
        lambda stream, config: chart.ingest_responses(stream, store, config),
    )
    landed_df = store.raw.read().select(
        "request_id", "response_id", *schemas.RAW_CHART.names
    )
    assert_matches_sql(landed_df, feed_sql.LANDED_ROWS, odd_tables)
    rejected_sql = (
        f"SELECT response_id FROM ({feed_sql.VALIDATED_RESPONSES}) WHERE NOT usable"
    )
    assert_matches_sql(
        store.rejected.read().filter("reason IS NOT NULL").select("response_id"),
        rejected_sql,
        odd_tables,
    )


def test_readiness(feed, by_day, odd_tables):
    sink = by_day(chart.READINESS_SCHEMA)
    feed(
        "chart_responses",
        lambda stream, config: chart.track_readiness(stream, sink, config),
    )
    assert_matches_sql(sink.read(), streams_sql.DAY_READINESS, odd_tables)


def test_merging(feed, store, odd_tables):
    feed(
        "chart_raw",
        lambda stream, config: chart.merge_raw_stream(stream, store, config),
    )
    assert_matches_sql(
        store.merged.read(store.markers.progress().done(MERGE)),
        charts_sql.MERGED_CHART,
        odd_tables,
    )


def test_chained_streams_match_batch_jobs_after_invalidation_revision_and_failure(
    spark, store, tmp_path
):
    source_dir = tmp_path / "source"
    seed_df = table(
        spark, schemas.FILM_LABELS, [{"movie_cd": "G", "rep_nation_cd": "F"}]
    )

    def run_streams(config_cls: type[StreamConfig] = StreamConfig) -> None:
        responses_df = stream_files(spark, str(source_dir), schemas.RESPONSES)
        chart.run_chart_streams(
            responses_df, store, config_cls(str(tmp_path / "progress")), seed_df
        )

    write_parquet_file(
        source_dir / "0.parquet", schemas.RESPONSES, make_complete_responses(TWO_DAYS)
    )
    run_streams()
    write_parquet_file(
        source_dir / "1.parquet",
        schemas.RESPONSES,
        [make_response(FIRST_DAY, "all", None, page=1, http_status=500)],
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_streams(FailBeforeCommit)
    run_streams()
    assert (
        store.markers.progress().done(ENRICH)
        == store.markers.progress().done(MERGE)
        == {SECOND_DAY}
    )
    assert to_multiset(
        store.enriched.read().filter("movie_cd = 'A'"), *CHART_COLUMNS
    ) == {(SECOND_DAY, "A", 1, None, None): 1}

    revised_responses = [
        *make_complete_responses(TWO_DAYS[:6], minute=1),
        make_response(FIRST_DAY, "all", '{"result": {"rows": []}}', page=1),
    ]
    write_parquet_file(source_dir / "2.parquet", schemas.RESPONSES, revised_responses)
    run_streams()
    batch_store = ChartStore.at(spark, str(tmp_path / "batch"))
    backfill(
        spark.read.schema(schemas.RESPONSES).parquet(str(source_dir)),
        batch_store,
        BOTH_DAYS,
        seed_df,
    )
    for stage in ("raw", "rejected", "merged", "labels", "enriched"):
        assert to_multiset(
            getattr(store, stage).read().drop("extra_members")
        ) == to_multiset(getattr(batch_store, stage).read().drop("extra_members"))


def test_daily_state_is_compacted_and_replay_is_idempotent(spark, tmp_path):
    batch_df = spark.range(1).selectExpr(f"'{FIRST_DAY}' AS dt", "1L AS seen")
    for batch_id in (0, 0, 1, 2, 3, 3):
        _, state_df = merge_batch_into_state(
            batch_df,
            batch_id,
            StreamConfig(str(tmp_path)),
            lambda df: df.groupBy("dt").sum().toDF(*batch_df.columns),
        )
        assert to_multiset(state_df) == {(FIRST_DAY, batch_id + 1): 1}
    assert len(list_data_files(tmp_path / "state")) == 2


def test_new_day_summaries(spark, feed, by_day, odd_tables):
    sink = by_day(markers.DAILY_SUMMARY_SCHEMA)
    read_raw = make_day_reader(read_table(spark, odd_tables, "chart_raw"))
    feed(
        "done_markers",
        lambda stream, config: markers.summarise_new_days(
            stream, read_raw, sink, config
        ),
    )
    assert_matches_sql(sink.read(), streams_sql.RELEASED_DAY_SUMMARIES, odd_tables)


def test_dimension_updates(spark, feed, odd_tables, tmp_path):
    dimension = SnapshotTable(spark, str(tmp_path / "labels"), schemas.DATED_LABELS)
    read_raw = make_day_reader(read_table(spark, odd_tables, "chart_raw"))
    seed_df = read_table(spark, odd_tables, "movie_labels")
    feed(
        "done_markers",
        lambda stream, config: markers.stream_dimension_updates(
            stream, read_raw, dimension, config, seed_df
        ),
    )
    assert_matches_sql(
        select_labels(dimension.read()), streams_sql.LABELS_OF_RELEASED_DAYS, odd_tables
    )


def test_dimension_retracts_labels_from_revised_and_withheld_days(
    spark, store, tmp_path
):
    dimension = SnapshotTable(spark, str(tmp_path / "followed"), schemas.DATED_LABELS)

    def write_merged_day(day: str, **labels: str | None) -> None:
        rows = [
            {"dt": day, "movie_cd": code, "multi_movie_yn": label}
            for code, label in labels.items()
        ]
        with store.markers.writing(MERGE, [day]):
            store.merged.replace(table(spark, schemas.MERGED_CHART, rows), [day])

    def refresh_dimension() -> set[tuple]:
        markers.stream_dimension_from_store(
            store, dimension, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
        return set(to_multiset(dimension.read(), "movie_cd", "multi_movie_yn"))

    write_merged_day(FIRST_DAY, a="Y", b="Y")
    write_merged_day(SECOND_DAY, a="N", c="N")
    assert refresh_dimension() == {("a", "Y"), ("b", "Y"), ("c", "N")}
    write_merged_day(FIRST_DAY, a=None)
    assert refresh_dimension() == {("a", "N"), ("c", "N")}
    store.markers.withdraw(MERGE, [SECOND_DAY])
    store.markers.mark(MERGE, [], withheld=[SECOND_DAY])
    assert refresh_dimension() == {("a", None)}


def test_enrichment(spark, feed, store, odd_tables):
    seed_df = read_table(spark, odd_tables, "movie_labels")
    merge(read_table(spark, odd_tables, "chart_raw"), store)
    read_merged = store.merged.read
    feed(
        "done_markers",
        lambda stream, config: markers.stream_enrichment(
            stream, read_merged, store, config, seed_df, CHART_YEAR
        ),
    )
    assert_matches_sql(store.enriched.read(), charts_sql.ENRICHED_CHART, odd_tables)


def test_hourly_totals(feed, by_day, odd_tables):
    sink = by_day(hourly.HOURLY_TOTALS_SCHEMA)
    feed(
        "hourly_files",
        lambda stream, config: hourly.stream_hourly_totals(stream, sink, config),
    )
    assert_matches_sql(sink.read().drop("dt"), streams_sql.HOUR_TOTALS, odd_tables)


def test_page_view_totals(feed, by_day, odd_tables):
    sink = by_day(hourly.SITE_TOTALS_SCHEMA)
    feed(
        "wiki_lines",
        lambda stream, config: hourly.stream_site_totals(stream, sink, config),
    )
    assert_matches_sql(sink.read(), streams_sql.SITE_TOTALS, odd_tables)


def test_status_messages(spark, feed, odd_tables, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"), OK_MESSAGES)
    feed(
        "task_runs",
        lambda stream, config: hourly.enqueue_success_notifications(
            stream, outbox, config
        ),
    )
    assert_matches_sql(outbox.read(), streams_sql.OK_MESSAGES, odd_tables)


def test_batch_rewrites_only_affected_partitions(spark, store, tmp_path):
    merged_table = store.merged
    source_dir = tmp_path / "source"
    files_per_run = []
    for part, rows in enumerate([TWO_DAYS[3:], TWO_DAYS[:3]]):
        write_parquet_file(source_dir / f"{part}.parquet", schemas.RAW_CHART, rows)
        stream = stream_files(spark, str(source_dir), schemas.RAW_CHART)
        chart.merge_raw_stream(
            stream, store, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
        files_per_run.append(list_data_files(f"{merged_table.root}/dt={SECOND_DAY}"))
    assert files_per_run[0] == files_per_run[1]
    assert to_multiset(merged_table.read(), *CHART_COLUMNS) == TWO_DAYS_MERGED


def test_input_table_can_be_a_parquet_directory(spark, tmp_path):
    for part in range(2):
        write_parquet_file(
            tmp_path / "chart_raw.parquet" / f"{part}.parquet",
            schemas.RAW_CHART,
            TWO_DAYS[part::2],
        )
    assert (
        to_multiset(streams.stream_merge_chart(spark, str(tmp_path)), *CHART_COLUMNS)
        == TWO_DAYS_MERGED
    )


def test_polling_stream_can_start_before_producer_and_run_concurrently(spark, tmp_path):
    store = ChartStore.at(spark, str(tmp_path / "store"))
    config = StreamConfig(str(tmp_path / "progress"), every="1 second")
    consumer = markers.stream_enrichment(
        store.markers.stream(MERGE), store.merged.read, store, config
    )
    try:
        for day in (SECOND_DAY, FIRST_DAY):
            merge(table(spark, schemas.RAW_CHART, TWO_DAYS), store, [day])
        consumer.processAllAvailable()
    finally:
        consumer.stop()
    assert to_multiset(store.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED
