"""Tests for the hourly jobs, covering reruns, late-arriving files and failure recovery."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.plans.hourly import (
    HourlyStore,
    convert_to_parquet,
    write_by_hour,
    load_hours,
    update_latest_values,
)
from marquee.schemas import DELIVERIES, TASK_RUNS
from tests.faults import InjectedFailure, stopping_at
from tests.rows import (
    at,
    make_step_attempt,
    to_multiset,
    list_data_files,
    make_delivery,
    table,
)

MIDNIGHT, ONE = "2025031100", "2025031101"
FILES = [
    make_delivery("2025-03-10 15:00", "a.csv", "1,a,10\n2,a,20\nshort\n"),
    make_delivery("2025-03-10 16:00", "a.csv", "1,b,30\n1,,\n"),
]
REPLACEMENT_DELIVERY = make_delivery("2025-03-10 15:00", "a.csv", "3,c,5\n", minute=1)


def test_rerun_overwrites_only_its_hour_partition(spark, tmp_path):
    store = HourlyStore.at(spark, str(tmp_path))
    assert load_hours(table(spark, DELIVERIES, FILES), store) == [MIDNIGHT, ONE]
    assert to_multiset(store.rejected.read(), "file_name", "record") == {
        ("a.csv", "short"): 1
    }
    other_hour_files = list_data_files(
        f"{store.records.root}/year=2025/month=03/day=11/hour=01"
    )

    load_hours(
        table(spark, DELIVERIES, [*FILES, REPLACEMENT_DELIVERY]), store, [MIDNIGHT]
    )
    assert to_multiset(store.totals.read()) == Counter(
        [(MIDNIGHT, "c", 1, 5), (ONE, "b", 1, 30), (ONE, None, 1, None)]
    )
    assert store.rejected.read().isEmpty()
    assert other_hour_files and other_hour_files < list_data_files(store.records.root)


def test_convert_to_parquet_overwrites_output_without_partitioning(spark, tmp_path):
    convert_to_parquet(table(spark, DELIVERIES, FILES), str(tmp_path))
    records = convert_to_parquet(
        table(spark, DELIVERIES, [REPLACEMENT_DELIVERY]), str(tmp_path)
    )
    assert to_multiset(records, "id", "name", "value") == {(3, "c", 5): 1}
    assert not any(path.is_dir() for path in (tmp_path / "records").iterdir())


@pytest.mark.parametrize(
    "runs",
    [[None], [[MIDNIGHT], [ONE]], [[ONE], [MIDNIGHT]], [[ONE], [MIDNIGHT], [ONE]]],
)
def test_latest_values_are_independent_of_load_order(spark, tmp_path, runs):
    for hours in runs:
        current = update_latest_values(
            table(spark, DELIVERIES, FILES), str(tmp_path), hours
        )
    first_hour = at("2025-03-10 15:00")
    second_hour = at("2025-03-10 16:00")
    expected = [
        (1, None, None, second_hour, first_hour, 3),
        (2, "a", 20, first_hour, first_hour, 1),
    ]
    assert to_multiset(current.read().drop("file_id")) == Counter(expected)


def test_replacing_file_retracts_its_old_records(spark, tmp_path):
    update_latest_values(table(spark, DELIVERIES, FILES), str(tmp_path))
    current = update_latest_values(
        table(spark, DELIVERIES, [*FILES, REPLACEMENT_DELIVERY]),
        str(tmp_path),
        [MIDNIGHT],
    )
    assert to_multiset(current.read(), "id", "records") == Counter([(1, 2), (3, 1)])


@pytest.mark.parametrize(
    "stops",
    [
        [],
        ["affected_ids"],
        ["by_hour"],
        ["current"],
        ["markers/upsert"],
        ["current", "current"],
    ],
    ids=str,
)
def test_replacing_file_recomputes_only_affected_ids(spark, tmp_path, stops):
    files = [*FILES, make_delivery("2025-03-10 16:00", "b.csv", "2,b,1\n9,b,1\n")]
    update_latest_values(table(spark, DELIVERIES, files), str(tmp_path))
    # Duplicate the other hour's stored records so the counts reveal which ids are recomputed.
    for file in list_data_files(tmp_path / f"by_hour/hour_key={ONE}"):
        pq.write_table(pa.concat_tables([pq.ParquetFile(file).read()] * 2), file)
    revised = table(spark, DELIVERIES, [*files, REPLACEMENT_DELIVERY])
    for failure_dir in stops:
        # Fail on the second marker write: the first marks the hour as started, the second as complete.
        with pytest.raises(InjectedFailure), stopping_at(
            str(tmp_path / failure_dir), 2 if "markers" in failure_dir else 1
        ):
            update_latest_values(revised, str(tmp_path), [MIDNIGHT])
    current = update_latest_values(revised, str(tmp_path), [MIDNIGHT])
    assert to_multiset(current.read(), "id", "records") == Counter(
        [(1, 4), (2, 2), (3, 1), (9, 1)]
    )


def test_next_run_recovers_stored_but_unpublished_hour(spark, tmp_path):
    files = table(spark, DELIVERIES, FILES)
    with pytest.raises(InjectedFailure), stopping_at(str(tmp_path / "current")):
        update_latest_values(files, str(tmp_path), [MIDNIGHT])
    assert to_multiset(
        update_latest_values(files, str(tmp_path), [ONE]).read(), "id", "records"
    ) == Counter([(1, 3), (2, 1)])


@pytest.mark.parametrize(
    ("zone", "folder"),
    [
        ("Asia/Seoul", "year=2025/month=01/day=01/hour=00"),
        ("UTC", "year=2024/month=12/day=31/hour=15"),
    ],
)
def test_write_by_hour_partitions_in_given_time_zone(spark, tmp_path, zone, folder):
    log = table(
        spark,
        TASK_RUNS,
        [make_step_attempt("load", "fetch", "2024-12-31 15:00:00.000001")],
    )
    for _ in range(2):
        stored = write_by_hour(log, str(tmp_path), "logical_ts", zone)
    assert {file.parent for file in list_data_files(tmp_path)} == {
        Path(tmp_path, folder)
    }
    assert to_multiset(stored.read(), *TASK_RUNS.names) == to_multiset(log)
