"""Tests for partitioned tables, versioned snapshots, markers and scratch space."""

from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error

from marquee.functions.labels import LABEL_COLUMNS
from marquee.periods import day_range
from marquee.schemas import FILM_LABELS, RAW_CHART
from marquee.session import run_concurrently, using_settings
from marquee.store.markers import DIMENSION, ENRICH, INGEST, MERGE, MarkerLog
from marquee.store.partitioned import BatchLog, PartitionedTable
from marquee.store.scratch import ScratchSpace, keep, remove_persistent_scratch
from marquee.store.snapshots import CorruptSnapshotError, SnapshotTable
from tests.faults import InjectedFailure, stopping_at
from tests.rows import (
    BOTH_DAYS,
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    to_multiset,
    list_data_files,
    make_chart_row,
    table,
)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    error_message = concat(lit("broken "), "movie_cd")
    return df.repartition(2).withColumn(
        "movie_cd", raise_error(error_message).cast("string")
    )


@pytest.fixture(params=[(), LABEL_COLUMNS], ids=["by_day", "by_day_and_labels"])
def chart(spark, tmp_path, request) -> PartitionedTable:
    chart_table = PartitionedTable(
        spark, str(tmp_path / "a chart"), RAW_CHART, within=request.param
    )
    chart_table.replace(table(spark, RAW_CHART, TWO_DAYS))
    return chart_table


@pytest.fixture
def films(spark, tmp_path) -> SnapshotTable:
    snapshot_table = SnapshotTable(spark, str(tmp_path / "new" / "films"), FILM_LABELS)
    snapshot_table.publish(table(spark, FILM_LABELS, [{"movie_cd": "A"}]))
    return snapshot_table


def test_round_trip_preserves_schema_and_rows(spark, chart):
    assert chart.read().schema == RAW_CHART
    assert to_multiset(chart.read()) == to_multiset(table(spark, RAW_CHART, TWO_DAYS))


def test_read_prunes_unrequested_partitions(chart):
    assert all(
        f"dt={FIRST_DAY}" in path for path in chart.read([FIRST_DAY]).inputFiles()
    )


def test_missing_partition_reads_as_empty_dataframe_with_schema(chart):
    assert chart.read(["20240103"]).schema == RAW_CHART
    assert chart.read(["20240103"]).isEmpty()


def test_replace_removes_stale_label_partitions_and_preserves_other_days(spark, chart):
    second_day_files = list_data_files(f"{chart.root}/dt={SECOND_DAY}")
    chart.replace(
        table(spark, RAW_CHART, [make_chart_row(FIRST_DAY, "multi_Y", "D", 1)])
    )
    assert to_multiset(chart.read([FIRST_DAY]), "movie_cd", *LABEL_COLUMNS) == {
        ("D", "Y", None): 1
    }
    assert list_data_files(f"{chart.root}/dt={SECOND_DAY}") == second_day_files


def test_replace_with_empty_input_clears_target_partition(spark, chart):
    chart.replace(table(spark, RAW_CHART, []), [FIRST_DAY])
    assert set(to_multiset(chart.read(), "dt")) == {(SECOND_DAY,)}
    assert chart.read([FIRST_DAY]).isEmpty()


def test_replace_can_overwrite_its_source_table(chart):
    chart.replace(chart.read().filter("movie_cd = 'A'"), BOTH_DAYS)
    assert to_multiset(chart.read(), "dt", "movie_cd") == {
        (FIRST_DAY, "A"): 3,
        (SECOND_DAY, "A"): 1,
    }


def test_task_failure_or_out_of_range_row_leaves_table_unchanged(spark, chart):
    files_before = list_data_files(chart.root)
    df = table(spark, RAW_CHART, TWO_DAYS)
    with pytest.raises(Exception, match="broken"):
        chart.replace(with_task_failure(df), BOTH_DAYS)
    with pytest.raises(Exception, match="outside the periods"):
        chart.replace(df, [FIRST_DAY])
    assert list_data_files(chart.root) == files_before


def test_replace_aborts_when_partition_delete_fails(spark, tmp_path):
    chart = PartitionedTable(spark, str(tmp_path), RAW_CHART, within=("slice_name",))
    chart.replace(table(spark, RAW_CHART, TWO_DAYS))
    files_before = list_data_files(tmp_path)
    with pytest.raises(InjectedFailure), stopping_at(f"{tmp_path}/dt={FIRST_DAY}"):
        chart.replace(chart.read().filter(f"dt = '{SECOND_DAY}' OR slice_name = 'all'"))
    assert list_data_files(tmp_path) == files_before


def test_batch_replay_is_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path / "log"), RAW_CHART)
    df = table(spark, RAW_CHART, TWO_DAYS)
    assert batch_log.add(df, "1") == batch_log.add(df, "1") == BOTH_DAYS
    assert batch_log.add(df.filter(col("dt") == SECOND_DAY), "10") == [SECOND_DAY]
    assert to_multiset(batch_log.read(), "dt") == {(FIRST_DAY,): 9, (SECOND_DAY,): 12}


def test_missing_snapshot_reads_as_empty_dataframe_with_schema(spark, tmp_path):
    missing_table = SnapshotTable(spark, str(tmp_path / "none"), FILM_LABELS)
    assert not missing_table.exists()
    assert missing_table.read().schema == FILM_LABELS
    assert missing_table.read().isEmpty()


def test_publishing_from_current_snapshot_preserves_history(films):
    films.publish(films.read().withColumn("multi_movie_yn", lit("Y")))
    assert to_multiset(films.read()) == {("A", "Y", None): 1}
    assert to_multiset(films.history()) == Counter(
        [("A", None, None, 1), ("A", "Y", None, 2)]
    )


def test_failed_and_partially_written_versions_are_ignored(films):
    with pytest.raises(Exception, match="broken"):
        films.publish(with_task_failure(films.read()))
    uncommitted_dir = Path(films.root, "version=000007")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("made up for the test")
    assert films.versions() == [1]
    assert to_multiset(films.read()) == {("A", None, None): 1}
    assert films.publish(films.read()) == 8


@pytest.mark.parametrize(
    "damage", [lambda path: path.write_text("made up for the test"), Path.unlink]
)
def test_reading_corrupt_snapshot_raises(films, damage):
    for path in list_data_files(films.root):
        damage(path)
    with pytest.raises(CorruptSnapshotError):
        films.read()


def test_interrupted_rerun_invalidates_previous_marker(spark, tmp_path):
    markers = MarkerLog(spark, str(tmp_path / "markers"))
    markers.mark(MERGE, BOTH_DAYS)
    with pytest.raises(InterruptedError), markers.writing(MERGE, [FIRST_DAY]):
        raise InterruptedError
    assert markers.progress().done(MERGE) == {SECOND_DAY}
    assert markers.progress().unfinished(MERGE) == {FIRST_DAY}
    markers.mark(MERGE, [FIRST_DAY])
    assert markers.progress().done(MERGE) == set(BOTH_DAYS)


def test_day_is_stale_when_upstream_changes_during_write(spark, tmp_path):
    markers = MarkerLog(spark, str(tmp_path / "markers"))
    markers.mark(MERGE, BOTH_DAYS)
    with markers.writing(ENRICH, BOTH_DAYS):
        markers.mark(MERGE, [FIRST_DAY])
    progress = markers.progress()
    assert progress.up_to_date(ENRICH, progress.moments(MERGE)) == {SECOND_DAY}


def test_markers_support_concurrent_writes_to_different_datasets(spark, tmp_path):
    markers = MarkerLog(spark, str(tmp_path / "markers"))
    days = day_range("20240101", "20240109")
    datasets = [INGEST, MERGE, ENRICH, DIMENSION]
    run_concurrently(
        spark, lambda dataset: [markers.mark(dataset, [day]) for day in days], datasets
    )
    assert to_multiset(markers.read(), "dataset", "dt") == Counter(
        product(datasets, days)
    )


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    persistent_df = keep(spark.range(3))
    files_before = list_data_files(checkpoint_dir)
    with ScratchSpace(spark) as scratch:
        assert all(
            checkpoint_dir in path for path in scratch.keep(spark.range(3)).inputFiles()
        )
    assert list_data_files(checkpoint_dir) == files_before
    assert persistent_df.count() == 3
    remove_persistent_scratch()
    assert list_data_files(checkpoint_dir) < files_before


def test_overlapping_overrides_restore_session_config(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    first_override = using_settings(spark, {key: "1b"})
    second_override = using_settings(spark, {key: "2b"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "2b"
    assert spark.conf.get(key, None) is None
