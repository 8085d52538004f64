"""Tests for chart jobs covering reruns, late-arriving data, incomplete days and failure recovery."""

from collections import Counter

import pytest
from pyspark.sql.functions import lower

from marquee.operators.dimension import select_labels
from marquee.plans.backfill import audit_backfill, backfill, publish_landed, reload_days
from marquee.plans.chart_load import (
    LoadReport,
    import_raw_chart,
    ingest,
    load_days,
    merge,
)
from marquee.plans.custom_slices import SlicedChart
from marquee.plans.dimension import update_dimension, recompute_dimension
from marquee.plans.enrichment import add_late_days, enrich
from marquee.plans.repair import deduplicate_table, validate
from marquee.reports.loads import day_status
from marquee.schemas import FILM_LABELS, RAW_CHART, RESPONSES, STRING, schema_of
from marquee.sources.tables import read_table
from marquee.store.charts import ChartStore
from marquee.store.markers import DIMENSION, ENRICH, INGEST, MERGE
from marquee.store.scratch import ScratchSpace
from tests.faults import InjectedFailure, stopping_at
from tests.rows import (
    BOTH_DAYS,
    CHART_COLUMNS,
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    TWO_DAYS_DIMENSION,
    TWO_DAYS_ENRICHED,
    TWO_DAYS_MERGED,
    make_complete_responses,
    to_multiset,
    make_response_body,
    list_data_files,
    make_chart_row,
    make_response,
    table,
)

FAILED_RESPONSE = make_response(FIRST_DAY, "nation_K", None, page=1, http_status=500)


@pytest.fixture
def store(spark, tmp_path) -> ChartStore:
    return ChartStore.at(spark, str(tmp_path))


@pytest.fixture
def responses(spark):
    return table(spark, RESPONSES, make_complete_responses(TWO_DAYS))


@pytest.fixture
def merged(spark, store) -> ChartStore:
    merge(table(spark, RAW_CHART, TWO_DAYS), store)
    return store


def enrich_days(store, days, **options):
    return enrich(store.merged.read, store.markers.read(), store, days, **options)


def test_day_with_failed_request_is_published_only_after_successful_retry(spark, store):
    attempts = [*make_complete_responses(TWO_DAYS), FAILED_RESPONSE]
    report = load_days(
        table(spark, RESPONSES, attempts), store, [*BOTH_DAYS, "20240103"]
    )
    assert report == LoadReport(
        complete=[SECOND_DAY], incomplete=[FIRST_DAY], absent=["20240103"]
    )
    assert store.markers.progress().done(MERGE) == {SECOND_DAY}
    assert set(to_multiset(store.merged.read(), "dt")) == {(SECOND_DAY,)}
    assert to_multiset(store.rejected.read(), "dt", "reason") == {
        (FIRST_DAY, "http_error"): 1
    }

    files_before = list_data_files(store.merged.root)
    attempts.append(
        make_response(
            FIRST_DAY, "nation_K", '{"result": {"rows": []}}', minute=1, page=1
        )
    )
    assert (
        load_days(table(spark, RESPONSES, attempts), store, BOTH_DAYS).complete
        == BOTH_DAYS
    )
    assert to_multiset(store.merged.read(), *CHART_COLUMNS) == TWO_DAYS_MERGED
    assert files_before < list_data_files(store.merged.root)


def test_completed_day_is_reloaded_when_newer_response_arrives(spark, store, responses):
    load_days(responses, store, BOTH_DAYS)
    second_day_files = list_data_files(f"{store.merged.root}/dt={SECOND_DAY}")
    revised_df = table(
        spark,
        RESPONSES,
        make_complete_responses([make_chart_row(FIRST_DAY, "all", "Z", 1)], minute=9),
    )
    load_days(responses.union(revised_df), store, BOTH_DAYS)
    for stage in (store.raw, store.merged):
        assert to_multiset(stage.read([FIRST_DAY]), "movie_cd") == {("Z",): 1}
    assert list_data_files(f"{store.merged.root}/dt={SECOND_DAY}") == second_day_files


def test_complete_day_without_records_is_cleared_and_marked_done(
    spark, store, responses
):
    load_days(responses, store, BOTH_DAYS)
    load_days(
        table(spark, RESPONSES, make_complete_responses([], days=[FIRST_DAY])),
        store,
        [FIRST_DAY],
        redo=True,
    )
    assert (
        set(to_multiset(store.raw.read(), "dt"))
        == set(to_multiset(store.merged.read(), "dt"))
        == {(SECOND_DAY,)}
    )
    assert store.markers.progress().done(MERGE) == set(BOTH_DAYS)


def test_published_day_is_retracted_when_rerun_is_incomplete(spark, store, responses):
    load_days(responses, store, BOTH_DAYS)
    load_days(
        table(spark, RESPONSES, [*make_complete_responses(TWO_DAYS), FAILED_RESPONSE]),
        store,
        BOTH_DAYS,
        redo=True,
    )
    assert store.merged.read([FIRST_DAY]).isEmpty()
    status_df = day_status(store.raw.read(), store.markers.read())
    assert to_multiset(status_df, "dt", "status") == Counter(
        [(FIRST_DAY, "waiting"), (SECOND_DAY, "pending")]
    )


def test_reload_does_not_overwrite_complete_day_with_partial_data(
    spark, store, responses
):
    ingest(responses, store, BOTH_DAYS)
    files_before = list_data_files(store.raw.root)
    ingest(
        table(spark, RESPONSES, [FAILED_RESPONSE]), store, BOTH_DAYS, only_complete=True
    )
    assert list_data_files(store.raw.root) == files_before


def test_merge_preserves_extra_columns(spark, store, tmp_path):
    merge(
        table(spark, RAW_CHART, TWO_DAYS).withColumn("genre", lower("movie_cd")), store
    )
    extended_store = ChartStore.at(spark, str(tmp_path), schema_of(genre=STRING))
    enrich_days(extended_store, BOTH_DAYS)
    assert (
        to_multiset(
            extended_store.enriched.read().filter("genre = lower(movie_cd)"),
            *CHART_COLUMNS,
        )
        == TWO_DAYS_ENRICHED
    )


def test_completion_marker_is_not_written_before_data(spark, store):
    with pytest.raises(InjectedFailure), stopping_at(store.merged.root):
        merge(table(spark, RAW_CHART, TWO_DAYS), store)
    assert not store.markers.progress().done(MERGE)


@pytest.mark.parametrize(
    "runs",
    [[BOTH_DAYS], [[FIRST_DAY], [SECOND_DAY]], [[SECOND_DAY], [FIRST_DAY], BOTH_DAYS]],
)
def test_enrichment_is_independent_of_day_batching_and_order(merged, runs):
    for days in runs:
        enrich_days(merged, days, redo=True)
    assert to_multiset(merged.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED
    assert to_multiset(select_labels(merged.labels.read())) == TWO_DAYS_DIMENSION


def test_enrichment_processes_only_days_merged_since_last_enrichment(spark, merged):
    assert enrich_days(merged, [*BOTH_DAYS, "20240103"]).pending == ["20240103"]
    assert enrich_days(merged, BOTH_DAYS).enriched == []
    merge(table(spark, RAW_CHART, TWO_DAYS), merged, [SECOND_DAY])
    assert enrich_days(merged, BOTH_DAYS).enriched == [SECOND_DAY]


def test_late_arriving_day_rewrites_only_affected_partitions(spark, merged):
    merge(table(spark, RAW_CHART, [make_chart_row("20240103", "all", "G", 1)]), merged)
    enrich_days(merged, [SECOND_DAY, "20240103"])
    unaffected_files = list_data_files(f"{merged.enriched.root}/dt=20240103")
    changes_df = add_late_days(merged.merged.read, merged, [FIRST_DAY])
    assert to_multiset(
        changes_df.filter("change = 'restated'").drop("change")
    ) == Counter(
        [
            (SECOND_DAY, "A", None, None, "N", "K"),
            (SECOND_DAY, "B", None, "K", "Y", "K"),
        ]
    )
    assert (
        to_multiset(merged.enriched.read(BOTH_DAYS), *CHART_COLUMNS)
        == TWO_DAYS_ENRICHED
    )
    assert list_data_files(f"{merged.enriched.root}/dt=20240103") == unaffected_files


def test_failure_after_dimension_publish_does_not_lose_restatement(merged):
    enrich_days(merged, [SECOND_DAY])
    with pytest.raises(InjectedFailure), stopping_at(merged.enriched.root):
        enrich_days(merged, [FIRST_DAY])
    assert not merged.markers.progress().done(ENRICH)
    assert enrich_days(merged, [FIRST_DAY]).restated == [SECOND_DAY]
    assert to_multiset(merged.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED


def test_film_dimension_is_created_then_appended_to(merged):
    enrich_days(merged, BOTH_DAYS)
    with pytest.raises(FileNotFoundError):
        update_dimension(merged.enriched, merged.films, [FIRST_DAY], "append")
    modes = [
        update_dimension(merged.enriched, merged.films, [day])
        for day in (FIRST_DAY, SECOND_DAY, SECOND_DAY)
    ]
    assert modes == ["create", "append", "append"]
    assert to_multiset(merged.films.read()) == TWO_DAYS_DIMENSION


@pytest.mark.parametrize(
    ("folder", "write_no"),
    [
        *((folder, 1) for folder in ("raw", "merged", "labels", "enriched", "films")),
        *(("markers", completion_write_no) for completion_write_no in (2, 4, 6, 8)),
    ],
)
def test_backfill_recovers_from_failure_at_any_stage(
    store, responses, tmp_path, folder, write_no
):
    with pytest.raises(InjectedFailure), stopping_at(str(tmp_path / folder), write_no):
        backfill(responses, store, BOTH_DAYS)
    backfill(responses, store, BOTH_DAYS)
    assert store.raw.read().count() == len(TWO_DAYS)
    assert to_multiset(store.merged.read(), *CHART_COLUMNS) == TWO_DAYS_MERGED
    assert to_multiset(store.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED
    assert to_multiset(store.films.read()) == TWO_DAYS_DIMENSION


def test_backfill_skips_completed_work_and_accepts_days_in_any_order(
    store, responses, tmp_path
):
    backfill(responses, store, [SECOND_DAY])
    backfill(responses, store, [FIRST_DAY])
    assert to_multiset(store.films.read()) == TWO_DAYS_DIMENSION
    files_before = list_data_files(tmp_path)
    backfill(responses, store, BOTH_DAYS)
    assert list_data_files(tmp_path) == files_before


def read_store_contents(store: ChartStore) -> list:
    tables = store.merged, store.enriched, store.labels, store.films, store.dated_films
    completed_days = map(
        store.markers.progress().done, (INGEST, MERGE, ENRICH, DIMENSION)
    )
    return [
        to_multiset(store.raw.read(), *RAW_CHART.names),
        *(to_multiset(stage.read()) for stage in tables),
        *completed_days,
    ]


def test_new_responses_are_detected_regardless_of_fetch_time(spark, store):
    attempts = [
        *make_complete_responses([], days=[FIRST_DAY]),
        make_response(FIRST_DAY, "multi_Y", make_response_body([]), minute=20),
    ]
    late_response, tied_response = (
        make_response(
            FIRST_DAY, "all", make_response_body([{"movieCd": code}]), minute=10
        )
        for code in "LT"
    )
    for new_responses, expected_codes in (
        ([], ""),
        ([late_response], "L"),
        ([tied_response], "T"),
        ([FAILED_RESPONSE], ""),
    ):
        attempts += new_responses
        load_days(table(spark, RESPONSES, attempts), store, [FIRST_DAY])
        assert to_multiset(store.merged.read(), "movie_cd") == Counter(
            zip(expected_codes)
        )
    assert not store.markers.progress().done(MERGE)


@pytest.mark.parametrize("stop", ["enriched", "films"])
def test_backfill_propagates_revision_or_retraction_to_all_tables(
    spark, store, responses, tmp_path, stop
):
    # The revision permanently removes films D and E and A's nation label. C falls back to its second-day nation label.
    revised_rows = [row for row in TWO_DAYS[:6] if row["movie_cd"] != "D"]
    new_responses = (
        make_complete_responses(revised_rows, minute=1)
        if stop == "enriched"
        else [FAILED_RESPONSE]
    )
    seed_df = table(
        spark, FILM_LABELS, [{"movie_cd": "D"}, {"movie_cd": "B", "rep_nation_cd": "F"}]
    )
    backfill(responses, store, BOTH_DAYS, seed_df)
    responses = responses.union(table(spark, RESPONSES, new_responses))
    with pytest.raises(InjectedFailure), stopping_at(str(tmp_path / stop)):
        backfill(responses, store, BOTH_DAYS, seed_df)
    fresh_store = ChartStore.at(spark, str(tmp_path / "fresh"))
    audits = [
        to_multiset(
            audit_backfill(target, backfill(responses, target, BOTH_DAYS, seed_df))
        )
        for target in (store, fresh_store)
    ]
    assert (
        read_store_contents(store) == read_store_contents(fresh_store)
        and audits[0] == audits[1]
    )
    assert to_multiset(store.labels.read(), "movie_cd", "rep_nation_cd") == Counter(
        zip("ABCDG", [None, "F", "K", None, None])
    )

    versions = store.labels.versions(), store.films.versions()
    backfill(responses, store, BOTH_DAYS, seed_df)
    assert (store.labels.versions(), store.films.versions()) == versions


def test_enrichment_does_not_read_or_mark_day_with_unfinished_merge(merged):
    def read_merged(days):
        assert FIRST_DAY not in days
        return merged.merged.read(days)

    merged.markers.withdraw(ENRICH, [FIRST_DAY])
    merged.markers.withdraw(MERGE, [FIRST_DAY])
    assert enrich(read_merged, merged.markers.read(), merged, BOTH_DAYS).pending == [
        FIRST_DAY
    ]
    assert merged.markers.progress().done(ENRICH) == {SECOND_DAY}
    assert merged.enriched.read([FIRST_DAY]).isEmpty()
    merged.markers.mark(MERGE, [FIRST_DAY])
    enrich_days(merged, [FIRST_DAY])
    assert to_multiset(merged.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED


def test_recompute_reads_other_days_only_for_films_with_removed_data(spark, merged):
    enrich_days(merged, BOTH_DAYS)
    # These second-day rows would label every film, so changed labels reveal which films were looked up on that day.
    sentinel_rows = [
        make_chart_row(SECOND_DAY, "multi_Y", code, 1) for code in "ABCDEZ"
    ]

    def recompute_labels(first_day_rows: list[dict]) -> tuple[set, set]:
        days_read = set()

        def read_days(days):
            days_read.update(days)
            return table(
                spark,
                RAW_CHART,
                (row for row in first_day_rows + sentinel_rows if row["dt"] in days),
            )

        with ScratchSpace(spark) as scratch:
            dimension_df = recompute_dimension(
                merged.labels.read(),
                read_days,
                scratch,
                set(BOTH_DAYS),
                {FIRST_DAY},
                set(),
            )
            return days_read, set(
                to_multiset(select_labels(dimension_df)) - TWO_DAYS_DIMENSION
            )

    assert recompute_labels(TWO_DAYS[:9]) == ({FIRST_DAY}, set())
    assert recompute_labels(TWO_DAYS[:5] + TWO_DAYS[6:9]) == (
        set(BOTH_DAYS),
        {("A", "Y", "K")},
    )


def test_reload_rewrites_only_reloaded_and_relabelled_partitions(spark, store):
    raw_df = table(
        spark, RAW_CHART, [*TWO_DAYS, make_chart_row("20240103", "all", "G", 1)]
    )
    publish_landed(store, import_raw_chart(raw_df, store))
    unaffected_files = list_data_files(
        f"{store.enriched.root}/dt=20240103"
    ) | list_data_files(f"{store.merged.root}/dt={SECOND_DAY}")
    empty_and_partial_df = table(
        spark, RESPONSES, make_complete_responses([], days=[FIRST_DAY, "20240103"])[:9]
    )
    assert reload_days(
        empty_and_partial_df, store, [*BOTH_DAYS, "20240103"]
    ).complete == [FIRST_DAY]
    assert to_multiset(
        store.enriched.read().filter("movie_cd = 'A'"), *CHART_COLUMNS
    ) == {(SECOND_DAY, "A", 1, None, None): 1}
    assert to_multiset(store.labels.read(), "movie_cd") == Counter(zip("ABCG"))
    assert all(file.exists() for file in unaffected_files)


def test_sliced_chart_supports_custom_parameters_labels_and_key(spark, tmp_path):
    def make_slice_response(day, page, url_param, *titles):
        records = [{"movieNm": title, "audiCnt": str(len(title))} for title in titles]
        return make_response(
            day, "all", make_response_body(records), page=page, url_param=url_param
        )

    genre = "a+b/c %41=봄"
    attempts = [
        make_slice_response(FIRST_DAY, 0, "", "x", "yy"),
        make_slice_response(FIRST_DAY, 1, "area=01", "x"),
        make_slice_response(FIRST_DAY, 2, f"area=02&genre={genre}&page=1", "x"),
        make_slice_response(SECOND_DAY, 0, "genre=&area=07", "x"),
    ]
    chart = SlicedChart(
        spark,
        str(tmp_path / "a chart"),
        {"genre": "genre", "area": "area_cd"},
        key="movie_nm",
    )
    assert (
        chart.load(table(spark, RESPONSES, attempts), [*BOTH_DAYS, "20240103"])
        == BOTH_DAYS
    )
    assert list(tmp_path.glob(f"*/raw/dt={FIRST_DAY}/area=02/genre=*/page=1/*.parquet"))
    columns = ("movie_nm", "genre", "area_cd", "chart_rank")
    second_day_row = ("x", None, "07", 1)
    first_day_rows = [
        ("yy", None, None, 1),
        ("x", genre, "01", 2),
        ("x", genre, "02", 2),
    ]
    assert to_multiset(chart.merged.read(), *columns) == Counter(
        [*first_day_rows, second_day_row]
    )
    chart.load(
        table(spark, RESPONSES, [make_slice_response(FIRST_DAY, 0, "area=03", "z")]),
        BOTH_DAYS,
    )
    assert to_multiset(chart.merged.read(), *columns) == Counter(
        [("z", None, "03", 1), second_day_row]
    )
    with pytest.raises(Exception, match="not one of the five slices"):
        ingest(
            table(spark, RESPONSES, attempts),
            ChartStore.at(spark, str(tmp_path / "fixed")),
            BOTH_DAYS,
        )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_tables, tmp_path):
    raw_df = read_table(spark, odd_tables, "chart_raw")
    valid_table, quarantine_table = validate(raw_df, str(tmp_path))
    assert to_multiset(valid_table.read()) + to_multiset(
        quarantine_table.read().drop("reason")
    ) == to_multiset(raw_df)


def test_deduplication_rewrites_only_affected_partitions_and_recovers_lost_partition(
    spark, store, tmp_path
):
    ingest(
        table(spark, RESPONSES, make_complete_responses(TWO_DAYS + TWO_DAYS[:2] * 2)),
        store,
        BOTH_DAYS,
    )
    unaffected_files = list_data_files(f"{store.raw.root}/dt={SECOND_DAY}")
    journal_path = str(tmp_path / "journal")
    with pytest.raises(InjectedFailure), stopping_at(store.raw.root):
        deduplicate_table(store.raw, journal_path)
    # Simulate the worst-case failure: the old files are deleted but the new ones are not yet committed.
    for file in list_data_files(f"{store.raw.root}/dt={FIRST_DAY}"):
        file.unlink()
    report_df = deduplicate_table(store.raw, journal_path)
    assert to_multiset(store.raw.read(), *RAW_CHART.names) == to_multiset(
        table(spark, RAW_CHART, TWO_DAYS)
    )
    assert list_data_files(f"{store.raw.root}/dt={SECOND_DAY}") == unaffected_files
    assert report_df.filter("rewritten").isEmpty()


def test_hash_collisions_are_not_treated_as_duplicates(spark, store, tmp_path):
    # Spark's hash skips nulls, so it cannot distinguish which of two adjacent columns holds a value.
    rows = [
        make_chart_row(FIRST_DAY, "all", "A", 1, rnum=1),
        make_chart_row(FIRST_DAY, "all", "A", 1, chart_rank=1),
    ]
    store.raw.replace(table(spark, store.raw.schema, rows))
    files_before = list_data_files(store.raw.root)
    assert to_multiset(deduplicate_table(store.raw, str(tmp_path / "journal"))) == {
        (FIRST_DAY, 2, 1, False): 1
    }
    assert list_data_files(store.raw.root) == files_before
