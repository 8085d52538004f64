"""End-to-end tests for the CLI commands and their exit codes."""

import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

import marquee
from marquee import schemas
from marquee.cli import main
from marquee.cli.options import Status
from marquee.operators.dimension import select_labels
from marquee.plans.chart_load import import_raw_chart, merge
from marquee.plans.status import Webhook
from marquee.queries import films_sql
from marquee.sources.mixed_layout import write_mixed_layout
from marquee.sources.tables import read_table
from marquee.store.charts import ChartStore
from marquee.store.markers import MERGE
from marquee.store.snapshots import SnapshotTable
from tests.compare import assert_matches_sql
from tests.rows import (
    CHART_COLUMNS,
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    TWO_DAYS_DIMENSION,
    TWO_DAYS_ENRICHED,
    TWO_DAYS_MERGED,
    make_complete_responses,
    at,
    make_step_attempt,
    to_multiset,
    list_data_files,
    make_chart_row,
    table,
    write_parquet_file,
)

DATE_RANGE = ("2024-01-01", "2024-01-03")


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def at_store(spark, tmp_path) -> tuple[str, Path]:
    return "--store", tmp_path / "store"


@pytest.fixture
def store(spark, at_store) -> ChartStore:
    return ChartStore.at(spark, str(at_store[1]))


def test_daily_pipeline_runs_from_feed_to_film_dimension(store, at_store, tmp_path):
    for response in make_complete_responses(TWO_DAYS):
        (tmp_path / f"{response['dt']}-{response['url_param']}.json").write_text(
            response["body"]
        )
    for day in (FIRST_DAY, SECOND_DAY):
        assert (
            run(
                "fetch",
                day,
                *at_store,
                "--url",
                tmp_path.as_uri() + "/{dt}-{url_param}.json",
            )
            == Status.DONE
        )
        assert [
            run(job, day, *at_store) for job in ("daily", "enrich", "dimension")
        ] == [Status.DONE] * 3
    assert to_multiset(store.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED
    assert to_multiset(store.films.read()) == TWO_DAYS_DIMENSION


def test_completed_day_is_refetched_only_with_redo(store, at_store, tmp_path):
    fetch_args = (
        "fetch",
        FIRST_DAY,
        *at_store,
        "--url",
        tmp_path.as_uri() + "/{dt}-{url_param}.json",
    )
    for feed_audience, options, expected_audience in (
        (1, [], 1),
        (2, [], 1),
        (3, ["--redo"], 3),
    ):
        for response in make_complete_responses(
            [make_chart_row(FIRST_DAY, "all", "A", feed_audience)]
        ):
            (tmp_path / f"{response['dt']}-{response['url_param']}.json").write_text(
                response["body"]
            )
        assert (
            run(*fetch_args, *options)
            == run("daily", FIRST_DAY, *at_store)
            == Status.DONE
        )
        assert to_multiset(store.merged.read(), "audi_cnt") == {(expected_audience,): 1}


@pytest.mark.parametrize(
    "job", ["ingest", "merge", "daily", "enrich", "dimension", "backfill"]
)
def test_job_returns_waiting_when_input_is_missing(at_store, job):
    assert run(job, FIRST_DAY, *at_store) == Status.WAITING
    assert not list_data_files(at_store[1])


def test_corrupt_dimension_fails_the_run(store, at_store, tmp_path):
    write_parquet_file(
        tmp_path / "responses.parquet",
        schemas.RESPONSES,
        make_complete_responses(TWO_DAYS),
    )
    assert (
        run(
            "backfill",
            *DATE_RANGE,
            *at_store,
            "--responses",
            tmp_path / "responses.parquet",
        )
        == Status.DONE
    )
    assert to_multiset(store.films.read()) == TWO_DAYS_DIMENSION
    for file in list_data_files(store.films.root):
        file.write_text("made up for the test")
    assert run("dimension", SECOND_DAY, *at_store) == Status.FAILED
    assert store.films.versions() == [1]


def test_newest_wins_and_rebuild_correct_labels(spark, store, at_store):
    raw = table(spark, schemas.RAW_CHART, TWO_DAYS)
    merge(raw, store)
    assert (
        run("enrich", *DATE_RANGE, *at_store)
        == run("merge-labels", *at_store)
        == Status.DONE
    )
    assert to_multiset(store.films.read()) == TWO_DAYS_DIMENSION

    assert run("merge-labels", *at_store, "--newest-wins") == Status.DONE
    merge(raw.filter("slice_name != 'nation_F'"), store, [FIRST_DAY])
    assert run("rebuild-labels", *at_store) == Status.DONE
    for corrected in (store.films, store.labels):
        assert to_multiset(
            corrected.read().filter("movie_cd = 'C'"), "rep_nation_cd"
        ) == {("K",): 1}


def test_retracted_label_is_removed_from_all_tables(store, at_store, tmp_path):
    backfill_args = (
        "backfill",
        *DATE_RANGE,
        *at_store,
        "--responses",
        tmp_path / "responses",
    )
    write_parquet_file(
        tmp_path / "responses/first.parquet",
        schemas.RESPONSES,
        make_complete_responses(TWO_DAYS),
    )
    assert run(*backfill_args) == Status.DONE
    revised = [
        row
        for row in TWO_DAYS
        if row["dt"] == FIRST_DAY and row["slice_name"] != "nation_K"
    ]
    write_parquet_file(
        tmp_path / "responses/revised.parquet",
        schemas.RESPONSES,
        make_complete_responses(revised, minute=1),
    )
    assert run(*backfill_args) == Status.DONE
    for corrected in (store.merged, store.labels, store.enriched, store.films):
        assert set(
            to_multiset(corrected.read().filter("movie_cd = 'A'"), "rep_nation_cd")
        ) == {(None,)}


def test_sketch_and_model_commands_write_outputs(
    spark, store, at_store, odd_tables, tmp_path
):
    import_raw_chart(read_table(spark, odd_tables, "chart_raw"), store)
    hold_out_args = ("--hold-out-from", "2024-03-05")
    for command in (
        ["sketch"],
        ["cluster-runs"],
        ["suggest-labels", *hold_out_args],
        ["train-forecast", *hold_out_args],
    ):
        assert run(*command, *at_store, "--out", tmp_path / command[0]) == Status.DONE
    for output_dir in (
        "sketch",
        "cluster-runs/centres",
        "suggest-labels/suggestions",
        "train-forecast/forecasts",
    ):
        assert list_data_files(tmp_path / output_dir)
    path_args = ("--model", tmp_path / "train-forecast", "--out", tmp_path / "next")
    assert run("forecast-day", "2024-01-03", *at_store, *path_args) == Status.DONE
    assert set(to_multiset(spark.read.parquet(str(tmp_path / "next")), "movie_cd")) == {
        ("A",),
        ("B",),
        ("C",),
        ("G",),
    }


def test_existing_data_is_imported_deduplicated_and_streamed(
    spark, store, at_store, tmp_path
):
    write_mixed_layout(
        table(spark, schemas.RAW_CHART, TWO_DAYS * 2), str(tmp_path / "old")
    )
    assert (
        run("import-folders", *at_store, "--folders", tmp_path / "old") == Status.DONE
    )
    assert (
        run("remove-copies", *at_store)
        == run("validate", *at_store, "--out", tmp_path / "checked")
        == Status.DONE
    )
    assert store.raw.read().count() == len(TWO_DAYS)

    assert (
        run("merge", *at_store)
        == run("stream-enrich", *at_store, "--progress", tmp_path / "enrich")
        == Status.DONE
    )
    assert to_multiset(store.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED
    for job in ("stream-dimension", "stream-new-days"):
        assert (
            run(
                job,
                *at_store,
                "--out",
                tmp_path / job,
                "--progress",
                tmp_path / f"{job}-progress",
            )
            == Status.DONE
        )
    labels = SnapshotTable(
        spark, str(tmp_path / "stream-dimension"), schemas.DATED_LABELS
    ).read()
    assert to_multiset(select_labels(labels)) == TWO_DAYS_DIMENSION
    assert set(
        to_multiset(spark.read.parquet(str(tmp_path / "stream-new-days")), "row_count")
    ) == {(9,), (6,)}


@pytest.mark.parametrize(
    "commands",
    [
        ["stream-chart --source {}/responses"],
        ["stream-ingest --source {}/responses", "stream-merge", "stream-enrich"],
        ["stream-merge --source {}/raw", "stream-enrich"],
    ],
)
def test_chained_streaming_jobs_produce_enriched_chart(
    store, at_store, tmp_path, commands
):
    write_parquet_file(
        tmp_path / "responses/0.parquet",
        schemas.RESPONSES,
        make_complete_responses(TWO_DAYS),
    )
    write_parquet_file(tmp_path / "raw/0.parquet", schemas.RAW_CHART, TWO_DAYS)
    for name, *options in (command.format(tmp_path).split() for command in commands):
        assert (
            run(name, *options, *at_store, "--progress", tmp_path / name) == Status.DONE
        )
    assert to_multiset(store.enriched.read(), *CHART_COLUMNS) == TWO_DAYS_ENRICHED


def test_merge_accepts_external_raw_table_with_extra_columns(
    spark, store, at_store, tmp_path
):
    rows = [{**row, "genre": "drama"} for row in TWO_DAYS]
    write_parquet_file(
        tmp_path / "raw.parquet",
        schemas.schema_of(schemas.RAW_CHART, genre=schemas.STRING),
        rows,
    )
    assert (
        run(
            "merge",
            *at_store,
            "--raw",
            tmp_path / "raw.parquet",
            "--extra-columns",
            "genre string",
        )
        == Status.DONE
    )
    assert to_multiset(store.merged.read(), *CHART_COLUMNS) == TWO_DAYS_MERGED
    assert set(to_multiset(spark.read.parquet(store.merged.root), "genre")) == {
        ("drama",)
    }
    assert (
        run("merge", "20240103", *at_store, "--raw", tmp_path / "raw.parquet")
        == Status.WAITING
    )
    assert "20240103" not in store.markers.progress().done(MERGE)


def test_file_jobs_load_available_files_and_wait_for_missing_ones(spark, tmp_path):
    input_files = {
        "dumps/hour=2024030100/a.txt": "qaa x 1 2",
        "csv/2025/03/11/00/a.csv": "id,name,value\n1,a,2",
    }
    for name, text in input_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    dump_args = ("--dumps", tmp_path / "dumps", "--out", tmp_path / "views")
    csv_args = ("--files", tmp_path / "csv", "--out", tmp_path / "hours")
    assert [
        run("page-views", day, *dump_args) for day in ("2024-03-01", "2024-03-02")
    ] == [Status.DONE, Status.WAITING]
    assert [
        run("hourly", hour, *csv_args) for hour in ("2025031100", "2025031101")
    ] == [Status.DONE, Status.WAITING]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "views/page_views")), "title", "views"
    ) == {("x", 1): 1}
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "hours/totals")), "name", "total"
    ) == {("a", 2): 1}


def test_stream_page_views_aggregates_dumps_incrementally(spark, tmp_path):
    path_args = (
        "--dumps",
        tmp_path / "dumps",
        "--out",
        tmp_path / "totals",
        "--progress",
        tmp_path / "progress",
    )
    for hour in ("2024030123", "2024030100"):
        (tmp_path / f"dumps/hour={hour}").mkdir(parents=True)
        (tmp_path / f"dumps/hour={hour}/a.txt").write_text(
            "qaa x 1 20\nqaa malformed\n"
        )
        assert run("stream-page-views", *path_args) == Status.DONE
    totals = spark.read.parquet(str(tmp_path / "totals")).drop("dt")
    assert to_multiset(totals) == {("qaa", 2, 2, 40, at("2024-03-01 23:00")): 1}


@pytest.mark.parametrize(
    "command",
    [
        "latest-values --recorded --files {data}/hourly_files.parquet",
        "csv-to-parquet --recorded --files {data}/hourly_files.parquet",
        "lay-out --zone UTC --runs {data}/task_runs.parquet",
        "stream-readiness --progress {progress} --source {data}/chart_responses*",
        "stream-hourly --progress {progress} --source {data}/hourly_files*",
        "stream-status --progress {progress} --source {data}/task_runs* --files-per-batch 1",
    ],
)
def test_remaining_commands_write_output_tables(spark, odd_tables, tmp_path, command):
    args = [
        arg.format(data=odd_tables, progress=tmp_path / "progress")
        for arg in command.split()
    ]
    assert run(*args, "--out", tmp_path / "out") == Status.DONE
    assert list_data_files(tmp_path / "out")


def test_outbox_messages_stay_pending_until_webhook_accepts_them(
    spark, tmp_path, monkeypatch
):
    webhook = tmp_path / "webhook"
    outbox = tmp_path / "outbox"
    monkeypatch.setitem(
        spark.sparkContext.environment, "STATUS_WEBHOOK_URL", webhook.as_uri()
    )
    write_parquet_file(
        tmp_path / "runs.parquet",
        schemas.TASK_RUNS,
        [make_step_attempt("load", "fetch", "2025-03-10 15:00")],
    )
    assert (
        run("status", "--runs", tmp_path / "runs.parquet", "--out", outbox)
        == Status.DONE
    )
    assert run("deliver", "--outbox", outbox) == Status.WAITING
    webhook.touch()
    assert run("deliver", "--outbox", outbox) == Status.WAITING
    monkeypatch.setattr(
        "marquee.cli.hourly.Webhook",
        partial(Webhook, post=lambda url, payload: (204, "")),
    )
    assert run("deliver", "--outbox", outbox) == Status.DONE


def test_query_saves_result_and_fails_if_output_exists(spark, odd_tables, tmp_path):
    command = ("query", "weekly_chart", "--data", odd_tables, "--out", tmp_path / "out")
    assert [run(*command), run(*command)] == [Status.DONE, Status.FAILED]
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), films_sql.WEEKLY_RANKS, odd_tables
    )


def test_failed_job_exits_with_failure_code(tmp_path):
    command = [
        "daily",
        FIRST_DAY,
        "--store",
        tmp_path / "store",
        "--responses",
        tmp_path / "missing.parquet",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "marquee", "--conf", "spark.master=local[1]", *command],
        cwd=Path(marquee.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == Status.FAILED
    assert "daily failed" in result.stderr
