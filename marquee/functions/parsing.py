"""Strict parsing of strings into numbers and dates. Malformed values become null.

A plain cast is too permissive for feed data: it accepts ``1e3`` and ``NaN`` as numbers and ``2024-1`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from marquee.schemas import DATE, DOUBLE, INT, LONG, STRING

_INTEGER = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    INT: _INTEGER,
    LONG: _INTEGER,
    DOUBLE: _INTEGER + r"(\.[0-9]+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return when(matches_fully(text, pattern), text.try_cast(data_type))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a feed value as ``data_type``. Strings are unchanged; numbers and dates may have surrounding spaces."""
    return (
        text
        if data_type == STRING
        else cast_if_matches(text, f" *{_TYPE_PATTERNS[data_type]} *", data_type)
    )
