"""Tests that the physical query plans scale to large datasets."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from marquee.operators import enrich
from marquee.operators.dimension import get_earliest_labels
from marquee.operators.merge import merge_slices
from marquee.plans.chart_load import merge
from marquee.queries.catalog import QUERIES
from marquee.schemas import RAW_CHART
from marquee.session import using_settings
from marquee.store.charts import ChartStore
from tests.rows import (
    CHART_COLUMNS,
    TWO_DAYS,
    TWO_DAYS_ENRICHED,
    TWO_DAYS_MERGED,
    to_multiset,
    table,
)

# The JVM does not JIT-compile methods above this size, so they run several times slower.
MAX_JIT_METHOD_BYTES = 8000
PLAN_INSPECTION_CONF = {
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.adaptive.enabled": "false",
}

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2]
    in ("films", "page_views", "runs", "health", "estimates")
]
PARSING_QUERIES = [
    "json_records",
    "feed_scan",
    "feed_field_profile",
    "reload_diff",
    "csv_scan",
    "hourly_rollup",
]


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        with using_settings(spark, PLAN_INSPECTION_CONF):
            QUERIES[name](spark, odd_tables).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [*REPORT_QUERIES, *PARSING_QUERIES, "merged_chart"])
def test_plan_avoids_cross_joins_row_udfs_and_oversized_codegen_methods(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_small_daily_partitions_are_merged_with_one_shuffle(plan_of):
    assert plan_of("merged_chart").count("Exchange") == 1


def test_merged_chart_is_written_without_second_shuffle(spark, tmp_path, capsys):
    store = ChartStore.at(spark, str(tmp_path))
    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as save_spy:
        merge(table(spark, RAW_CHART, TWO_DAYS), store)
    save_spy.call_args.args[0]._df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert to_multiset(store.merged.read(), *CHART_COLUMNS) == TWO_DAYS_MERGED


def test_only_rows_with_missing_labels_are_joined_to_dimension(spark, either_plan):
    raw = table(spark, RAW_CHART, TWO_DAYS)
    with patch.object(enrich, "lookup", wraps=enrich.lookup) as lookup_spy:
        filled = enrich.fill_as_of(merge_slices(raw), get_earliest_labels(raw))
    assert set(to_multiset(lookup_spy.call_args.args[0], *CHART_COLUMNS)) == {
        row for row in TWO_DAYS_MERGED if None in row
    }
    assert to_multiset(filled, *CHART_COLUMNS) == TWO_DAYS_ENRICHED


def test_small_dimension_join_does_not_shuffle_chart(plan_of):
    assert "hashpartitioning" not in plan_of("enrich_from_dimension")


def test_large_dimension_uses_salted_join(plan_of, as_if_large):
    assert (
        len(
            re.findall(
                r"hashpartitioning\(movie_cd#\d+, _salt#",
                plan_of("enrich_from_dimension"),
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["wiki_top_pages", "segment_top_ten", "approx_rerank"])
def test_partial_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cumulative_audience", "dt:string,movie_cd:string,audi_cnt:bigint"),
        ("backfill_range", "dt:string,slice_name:string"),
        ("csv_scan", "file_id:bigint,csv_text:string"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))) == {columns}


@pytest.mark.parametrize("name", ["wiki_dump_audit", "film_wiki_attention"])
def test_month_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(dump_hour[^]]*LessThan\(dump_hour",
        plan_of(name),
    )
