"""Parse, list and filter the days and hours that a job processes.

Day keys use ``yyyyMMdd`` and hour keys use ``yyyyMMddHH``. Ranges are start-inclusive and end-exclusive.
Key lists grow with the date range rather than the data volume, so jobs can safely hold them in memory.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def parse_day(day: str) -> date:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date."""
    return date.fromisoformat(day)


def parse_hour(hour: str) -> datetime:
    """Parse ``yyyyMMddHH`` into a naive datetime."""
    if len(hour) != 10:
        raise ValueError(f"an hour is written yyyyMMddHH, not {hour!r}")
    return datetime.strptime(hour, "%Y%m%d%H")


def day_range(start: str, end: str | None = None) -> list[str]:
    """Return the day keys in ``[start, end)``, or only the key for ``start`` if ``end`` is omitted."""
    start_date = parse_day(start)
    num_days = 1 if end is None else (parse_day(end) - start_date).days
    return [
        f"{start_date + timedelta(days=offset):%Y%m%d}" for offset in range(num_days)
    ]


def hour_range(start: str, end: str | None = None) -> list[str]:
    """Return the hour keys in ``[start, end)``, or only the key for ``start`` if ``end`` is omitted."""
    start_time = parse_hour(start)
    num_hours = (
        1 if end is None else (parse_hour(end) - start_time) // timedelta(hours=1)
    )
    return [
        f"{start_time + timedelta(hours=offset):%Y%m%d%H}"
        for offset in range(num_hours)
    ]


def in_periods(periods: Collection[str], column: str = "dt") -> Column:
    """Build an ``IN`` filter for ``periods``. Prunes partitions, or Parquet row groups in unpartitioned tables."""
    if not periods:
        return lit(False)
    for key in periods:
        if not (key.isascii() and key.isdigit()):
            raise ValueError(f"a period key consists of digits, not {key!r}")
    # Build one SQL expression to avoid a JVM call per key, which adds up over a year of keys.
    quoted_keys = ", ".join(f"'{key}'" for key in sorted(periods))
    return expr(f"{column} IN ({quoted_keys})")


def list_periods(df: DataFrame, column: Column | str = "dt") -> list[str]:
    """Return the sorted, distinct period keys in ``df``."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def within_days(days: Collection[str], column: str, days_before: int = 0) -> Column:
    """Build a timestamp filter from the start of the first day, less ``days_before``, to the end of the last (UTC)."""
    if not days:
        return lit(False)
    first, last = (
        datetime.combine(parse_day(day), time(), UTC) for day in (min(days), max(days))
    )
    return (col(column) >= first - timedelta(days=days_before)) & (
        col(column) < last + timedelta(days=1)
    )


def within_hours(hours: Collection[str], column: str, timezone: str) -> Column:
    """Build a timestamp filter from the start of the first hour to the end of the last, in ``timezone``."""
    if not hours:
        return lit(False)
    first, last = (
        parse_hour(hour).replace(tzinfo=ZoneInfo(timezone))
        for hour in (min(hours), max(hours))
    )
    return (col(column) >= first) & (col(column) < last + timedelta(hours=1))
