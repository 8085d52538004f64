"""Column expressions for day keys, hour keys and schedule intervals.

Spark formats and truncates timestamps in the session time zone. These expressions use epoch seconds instead,
so their results are independent of the session and system time zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    day,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    sequence,
    substring,
    substring_index,
    timestamp_seconds,
    transform,
    translate,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

SEOUL = "Asia/Seoul"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
# The cutoff for daily workflows is 10:10 UTC, and a downstream job waits an hour for its upstream job.
DAILY_CUTOFF_SECONDS = 10 * HOUR_SECONDS + 10 * 60
WAIT_SECONDS = HOUR_SECONDS


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def _date_to_number(date: Column | str) -> Column:
    return year(date).cast("long") * 10000 + month(date) * 100 + day(date)


def _split_time_of_day(seconds: Column) -> list[Column]:
    """Split a number of seconds into the hour, minute and second of the day."""
    return [
        pmod(floor(seconds / unit), lit(modulus))
        for unit, modulus in ((HOUR_SECONDS, 24), (60, 60), (1, 60))
    ]


def key_to_date(key: Column | str = "dt") -> Column:
    """Convert a day or hour key to a date."""
    digits = substring(key, 1, 8).cast("int")
    return make_date(
        (digits / 10000).cast("int"), (digits / 100).cast("int") % 100, digits % 100
    )


def day_number(key: Column | str = "dt") -> Column:
    """Convert a ``yyyyMMdd`` key to days since 1970-01-01, for window range frames and date differences."""
    return unix_date(key_to_date(key))


def day_key(date: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return _zero_pad(_date_to_number(date), 8)


def month_key(key: Column | str = "dt") -> Column:
    """Extract the ``yyyyMM`` prefix from a day or hour key."""
    return substring(key, 1, 6)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def utc_day_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to days since 1970-01-01 in UTC."""
    return floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_day_number(timestamp))


def _to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Shift ``timestamp`` so that, read as UTC, it gives the wall-clock time in ``zone``."""
    return from_utc_timestamp(timestamp, zone)


def hour_key(timestamp: Column | str, zone: str = SEOUL) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` in ``zone``."""
    local_ts = _to_local_time(timestamp, zone)
    return _zero_pad(
        _date_to_number(utc_date(local_ts)) * 100
        + _split_time_of_day(unix_seconds(local_ts))[0],
        10,
    )


def hour_parts(key: Column | str) -> dict[str, Column]:
    """Split an hour key into zero-padded ``year``, ``month``, ``day`` and ``hour`` columns."""
    spans = {"year": (1, 4), "month": (5, 2), "day": (7, 2), "hour": (9, 2)}
    return {
        name: substring(key, start, width) for name, (start, width) in spans.items()
    }


def iso_timestamp(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as ISO 8601 with the UTC offset of ``zone``, such as ``2025-03-11T00:00:00+09:00``."""
    local_ts = _to_local_time(timestamp, zone)
    offset_seconds = unix_seconds(local_ts) - unix_seconds(timestamp)
    time_of_day, offset_text = (
        concat_ws(":", *(_zero_pad(part, 2) for part in parts))
        for parts in (
            _split_time_of_day(unix_seconds(local_ts)),
            _split_time_of_day(F.abs(offset_seconds))[:2],
        )
    )
    sign = when(offset_seconds < 0, "-").otherwise("+")
    return concat(
        utc_date(local_ts).cast("string"), lit("T"), time_of_day, sign, offset_text
    )


def date_keys(timestamp: Column | str) -> dict[str, Column]:
    """Return a timestamp in the five UTC formats that workflows use in paths and requests."""
    date = utc_date(timestamp)
    iso = iso_timestamp(timestamp)
    compact_iso = translate(iso, "-:", "")
    return {
        "ds": date.cast("string"),
        "ds_nodash": day_key(date),
        "ts": iso,
        "ts_nodash": substring_index(compact_iso, "+", 1),
        "ts_nodash_with_tz": compact_iso,
    }


def interval_seconds(cadence: Column) -> Column:
    """Return the schedule interval in seconds: one day for ``daily``, otherwise one hour."""
    return when(cadence == "daily", DAY_SECONDS).otherwise(HOUR_SECONDS)


def interval_start(timestamp: Column | str, cadence: Column, offset: int = 0) -> Column:
    """Return the start of the schedule interval containing ``timestamp``, shifted forward by ``offset`` intervals."""
    epoch_seconds = unix_seconds(timestamp)
    duration = interval_seconds(cadence)
    anchor = when(cadence == "daily", DAILY_CUTOFF_SECONDS).otherwise(0)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds - anchor, duration) + duration * offset
    )


def due_at(key: Column | str = "dt", grace_seconds: int = 0) -> Column:
    """Return the scheduled start of a day's run (the next day's cutoff) plus ``grace_seconds``."""
    next_midnight = (day_number(key).cast("long") + 1) * DAY_SECONDS
    return timestamp_seconds(next_midnight + DAILY_CUTOFF_SECONDS + grace_seconds)


def hourly_timestamps(key: Column | str = "dt") -> Column:
    """Return an array of the start timestamps of the 24 hours in a UTC day."""
    midnight = day_number(key).cast("long") * DAY_SECONDS
    return transform(
        sequence(midnight, midnight + DAY_SECONDS - 1, lit(HOUR_SECONDS)),
        timestamp_seconds,
    )
