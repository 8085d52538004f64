"""Compare every query that has an exact result against its reference SQL."""

import pytest

from marquee.queries import (
    charts_sql,
    dimensions_sql,
    feed_sql,
    films_sql,
    health_sql,
    hourly_sql,
    layouts_sql,
    models_sql,
    page_views_sql,
    quality_sql,
    runs_sql,
    streams_sql,
)
from marquee.queries.catalog import QUERIES
from marquee.sources.tables import TABLES
from tests.compare import assert_matches_sql
from tests.rows import write_parquet_file

REFERENCE_SQL = {
    "merged_chart": charts_sql.MERGED_CHART,
    "daily_chart_job": charts_sql.MERGED_COMPLETE_DAYS,
    "merge_chart": charts_sql.MERGED_CHART,
    "enrich_chart": charts_sql.ENRICHED_CHART,
    "chart_backfill": charts_sql.BACKFILL_AUDIT,
    "late_day_repair": charts_sql.LATE_DAY_CHANGES,
    "enrich_from_dimension": charts_sql.LABELS_FROM_DIMENSION,
    "enrich_as_of": charts_sql.LABELS_AS_OF,
    "slice_filter": charts_sql.FILTERED_FILM_DAYS,
    "fill_within_key": charts_sql.SHARED_LABELS,
    "drop_slice_columns": charts_sql.WITHOUT_SLICE_COLUMNS,
    "distinct_rows": charts_sql.DISTINCT_LISTINGS,
    "ingest_chart": feed_sql.LANDED_YEAR,
    "feed_scan": feed_sql.REQUEST_OUTCOMES,
    "feed_field_profile": feed_sql.FIELD_PROFILE,
    "json_records": feed_sql.TYPED_RECORDS,
    "tag_slice": feed_sql.RESPONSE_TAGS,
    "reload_diff": feed_sql.RELOAD_CHANGES,
    "replace_day": feed_sql.SLICES_AFTER_RELOAD,
    "partition_scan": layouts_sql.NEW_YEARS_DAY,
    "partitioned_write": layouts_sql.LABEL_PARTITIONS,
    "mixed_layout_scan": layouts_sql.CHART_FROM_PARTITION_PATHS,
    "hourly_layout_write": layouts_sql.HOUR_PARTITIONS,
    "maintain_dimension": dimensions_sql.ENRICHED_FILMS,
    "dimension_build": dimensions_sql.DATED_LABELS,
    "dimension_upsert": dimensions_sql.LABELS_WITH_GAPS_FILLED,
    "dimension_overwrite": dimensions_sql.LABELS_WITH_LATEST_VALUES,
    "label_history": dimensions_sql.LABEL_PERIODS,
    "select_labels": dimensions_sql.ROW_LABELS,
    "snapshot_scan": dimensions_sql.STORED_LABELS,
    "snapshot_write": dimensions_sql.LABELS_BEFORE_AND_AFTER,
    "snapshot_versions": dimensions_sql.MONTHLY_VERSION_COUNTS,
    "validate_raw_chart": quality_sql.QUARANTINED_ROWS,
    "remove_rerun_copies": quality_sql.DUPLICATES_PER_DAY,
    "backfill_range": quality_sql.DAYS_TO_LOAD,
    "committed_days": quality_sql.DAY_STATUS,
    "volume_anomalies": quality_sql.VOLUME_CHECKS,
    "slice_reconciliation": quality_sql.SLICE_MISMATCHES,
    "label_conflicts": quality_sql.CONFLICTING_LABELS,
    "label_fill_report": quality_sql.LABEL_SOURCES,
    "rerank": films_sql.DAILY_RANKS,
    "weekly_chart": films_sql.WEEKLY_RANKS,
    "rank_movement": films_sql.RANK_CHANGES,
    "segment_top_ten": films_sql.TOP_FILMS_BY_SEGMENT,
    "label_market_share": films_sql.MARKET_SHARES,
    "film_run_summary": films_sql.RUN_SUMMARIES,
    "cumulative_audience": films_sql.RUNNING_TOTALS,
    "chart_streaks": films_sql.STREAKS,
    "release_cohort_retention": films_sql.COHORT_RETENTION,
    "audience_decay_fit": films_sql.DECAY_FITS,
    "apply_per_day": films_sql.AUDIENCE_CONCENTRATION,
    "wiki_dump_audit": page_views_sql.HOUR_AUDIT,
    "wiki_top_pages": page_views_sql.TOP_PAGES,
    "wiki_trending_pages": page_views_sql.TRENDING_PAGES,
    "film_wiki_attention": page_views_sql.FILM_PAGE_VIEWS,
    "hourly_etl": hourly_sql.NAME_TOTALS,
    "csv_scan": hourly_sql.INFERRED_COLUMN_TYPES,
    "csv_to_parquet": hourly_sql.CURRENT_RECORDS,
    "hourly_aggregate": hourly_sql.NAME_TOTALS,
    "hourly_rollup": hourly_sql.PERIOD_TOTALS,
    "hourly_latest_values": hourly_sql.LATEST_VALUES,
    "status_messages": runs_sql.SIGNED_MESSAGES,
    "run_context": runs_sql.RUN_CONTEXTS,
    "date_keys": runs_sql.FORMATTED_DATES,
    "local_hour_key": runs_sql.SEOUL_HOURS,
    "adjacent_periods": runs_sql.ADJACENT_RUN_DATES,
    "interval_buckets": runs_sql.INTERVAL_ACTIVITY,
    "missed_intervals": runs_sql.INTERVALS_TO_CATCH_UP,
    "previous_success": runs_sql.RESUME_POINTS,
    "feed_reliability": health_sql.FEED_FAILURES,
    "feed_list_integrity": health_sql.LIST_ANOMALIES,
    "hourly_file_revisions": health_sql.FILE_REVISIONS,
    "hourly_delivery_audit": health_sql.HOURLY_DELIVERY_STATS,
    "step_reliability": health_sql.STEP_OUTCOMES,
    "peak_concurrency": health_sql.WORKFLOW_LOAD,
    "out_of_order_runs": health_sql.EARLY_STARTS,
    "stream_new_days": streams_sql.RELEASED_DAY_SUMMARIES,
    "stream_dimension": streams_sql.LABELS_OF_RELEASED_DAYS,
    "stream_enrich_chart": charts_sql.ENRICHED_CHART,
    "stream_ingest_chart": feed_sql.LANDED_ROWS,
    "stream_day_ready": streams_sql.DAY_READINESS,
    "stream_merge_chart": charts_sql.MERGED_CHART,
    "stream_hourly_aggregate": streams_sql.HOUR_TOTALS,
    "stream_status_messages": streams_sql.OK_MESSAGES,
    "stream_wiki_totals": streams_sql.SITE_TOTALS,
    "linked_film_codes": models_sql.LINKED_CODES,
    "restate_reloaded_days": charts_sql.ENRICHED_AFTER_RELOAD,
    "stream_chart_job": charts_sql.ENRICHED_COMPLETE_DAYS,
    "dimension_changes": dimensions_sql.REBUILD_CHANGES,
    "deliver_status_messages": runs_sql.DELIVERY_STATES,
    "incremental_load_windows": runs_sql.LOAD_WINDOWS,
}
APPROXIMATE_OR_ML_QUERIES = {
    "approx_distinct_films",
    "approx_audience_quantiles",
    "approx_rerank",
    "wiki_approx_distinct_pages",
    "wiki_heavy_hitters",
    "film_and_day_effects",
    "predict_missing_labels",
    "forecast_audience",
    "run_shape_clusters",
}
QUERIES_WITH_LARGE_DATA_PLAN = [
    "merged_chart",
    "fill_within_key",
    "enrich_chart",
    "enrich_from_dimension",
    "late_day_repair",
    "rerank",
    "weekly_chart",
    "rank_movement",
    "deliver_status_messages",
    "csv_to_parquet",
    "film_wiki_attention",
    "linked_film_codes",
    "stream_merge_chart",
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


def test_all_queries_are_covered():
    assert set(QUERIES) == set(REFERENCE_SQL) | APPROXIMATE_OR_ML_QUERIES


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd_tables", "small_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PLAN)
def test_large_data_plan_matches_reference_sql(spark, odd_tables, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), REFERENCE_SQL[name], odd_tables
    )


@pytest.mark.parametrize("name", sorted(APPROXIMATE_OR_ML_QUERIES))
def test_approximate_and_ml_queries_return_no_rows_for_empty_input(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).isEmpty()
