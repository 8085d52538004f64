"""Tests for periods, time keys, strict parsing and labels."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marquee.functions import timekeys
from marquee.functions.labels import ART_HOUSE
from marquee.functions.parsing import parse_as
from marquee.periods import day_range, within_hours, hour_range, in_periods
from marquee.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    RAW_CHART,
    STRING,
    schema_of,
)
from tests.rows import at, to_multiset, make_chart_row, table


def make_timestamps_df(spark, *timestamps):
    return table(
        spark, schema_of(instant=TIMESTAMP), [{"instant": ts} for ts in timestamps]
    )


def test_ranges_are_end_exclusive():
    assert len(day_range("2024-01-01", "2025-01-01")) == 366
    assert day_range("20240229") == ["20240229"]
    assert (
        day_range("2024-03-01", "2024-03-01")
        == day_range("2024-03-02", "2024-03-01")
        == []
    )
    assert hour_range("2024123123", "2025010101") == ["2024123123", "2025010100"]


@pytest.mark.parametrize("text", ["2023-02-29", "../x", "202401", ""])
def test_ranges_reject_invalid_days_and_hours(text):
    with pytest.raises(ValueError):
        day_range(text)
    with pytest.raises(ValueError):
        hour_range(text)


def test_in_periods_rejects_sql_injection(spark):
    with pytest.raises(ValueError):
        in_periods(["1') OR ('1'='1"])


def test_date_key_formats_at_seoul_midnight(spark):
    keys = (
        make_timestamps_df(spark, at("2025-03-10 15:00"))
        .withColumns(timekeys.date_keys("instant"))
        .drop("instant")
    )
    assert keys.first().asDict() == {
        "ds": "2025-03-10",
        "ds_nodash": "20250310",
        "ts": "2025-03-10T15:00:00+00:00",
        "ts_nodash": "20250310T150000",
        "ts_nodash_with_tz": "20250310T150000+0000",
    }


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    moments=st.lists(
        st.datetimes(
            datetime(1988, 1, 1), datetime(2037, 1, 1), timezones=st.just(UTC)
        ),
        min_size=20,
    ),
    zone=st.sampled_from(["Asia/Seoul", "UTC", "America/St_Johns", "Asia/Kathmandu"]),
)
def test_local_time_keys_match_standard_library(spark, moments, zone):
    keys = make_timestamps_df(spark, *moments).select(
        timekeys.hour_key("instant", zone), timekeys.iso_timestamp("instant", zone)
    )
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in moments]
    assert keys.collect() == [
        (f"{ts:%Y%m%d%H}", ts.isoformat(timespec="seconds")) for ts in local_times
    ]


@pytest.mark.parametrize(
    ("instant", "cadence", "start"),
    [
        ("2024-01-01 00:09:58", "daily", "2023-12-31 10:10"),
        ("2024-01-01 10:10", "daily", "2024-01-01 10:10"),
        ("2024-01-01 10:59:59.999999", "hourly", "2024-01-01 10:00"),
        ("1969-12-31 23:59:59.5", "hourly", "1969-12-31 23:00"),
    ],
)
def test_interval_includes_start_and_excludes_end(spark, instant, cadence, start):
    actual = make_timestamps_df(spark, at(instant)).select(
        timekeys.interval_start("instant", lit(cadence))
    )
    assert list(to_multiset(actual)) == [(at(start),)]


def test_within_hours_filters_timestamps_by_local_hour(spark):
    start = at("2025-03-10 15:00")
    tick = timedelta(microseconds=1)
    end = start + timedelta(hours=2)
    in_range = within_hours(["2025031100", "2025031101"], "instant", timekeys.SEOUL)
    assert set(
        to_multiset(
            make_timestamps_df(spark, start - tick, start, end - tick, end).filter(
                in_range
            )
        )
    ) == {(start,), (end - tick,)}


@pytest.mark.parametrize(
    ("kind", "readings"),
    [
        (
            INT,
            {
                " 7 ": 7,
                "+3": 3,
                "-0": 0,
                "2147483648": None,
                "1,200": None,
                "": None,
                "7\n": None,
                "1.0": None,
            },
        ),
        (
            LONG,
            {
                "2147483648": 2147483648,
                "9" * 20: None,
                "0" * 30 + "1": 1,
                "\t7": None,
                "1e3": None,
            },
        ),
        (
            DOUBLE,
            {"12.5": 12.5, "-3": -3.0, ".5": None, "5.": None, "NaN": None, "1d": None},
        ),
        (
            DATE,
            {
                " 2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-1-1": None,
                "2024": None,
            },
        ),
        (STRING, {" as it is ": " as it is ", "": ""}),
    ],
)
def test_parse_as_accepts_only_expected_formats(spark, kind, readings):
    df = table(spark, schema_of(text=STRING), [{"text": text} for text in readings])
    assert dict(df.select("text", parse_as(col("text"), kind)).collect()) == readings


def test_multi_character_label_raises_instead_of_truncating(spark):
    raw = table(
        spark,
        RAW_CHART,
        [make_chart_row("20240101", "all", "A", 1, multi_movie_yn="YES")],
    )
    with pytest.raises(Exception, match="must be one letter"):
        raw.agg(ART_HOUSE.smallest()).collect()
