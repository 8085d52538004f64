"""The five overlapping slices in which the feed serves a day's chart."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    when,
)

from marquee.functions.labels import LABEL_COLUMNS, LABELS


@dataclass(frozen=True)
class Slice:
    """The subset of films matching ``labels``, requested from the feed with ``url_param``."""

    name: str
    url_param: str
    labels: Mapping[str, str]

    def admits(self) -> Column:
        """Return a predicate for rows that belong to this slice. A null label never matches."""
        return reduce(
            and_,
            (col(column).eqNullSafe(value) for column, value in self.labels.items()),
            lit(True),
        )


SLICES = (
    Slice("all", "", {}),
    *(
        Slice(
            f"{label.short}_{value}",
            f"{label.parameter}={value}",
            {label.column: value},
        )
        for label in LABELS
        for value in (label.yes, label.no)
    ),
)


def _map_values(key: Column, mapping: Mapping[str, str | None]) -> Column:
    return coalesce(
        *(
            when(key == source, target)
            for source, target in mapping.items()
            if target is not None
        )
    )


def get_slice_name(url_param: Column) -> Column:
    """Map a request parameter to its slice name. An unknown slice raises an error to avoid losing its label."""
    unknown_slice_error = raise_error(
        concat(
            lit("not one of the five slices; load it as a custom slice: "), url_param
        )
    )
    return coalesce(
        _map_values(
            url_param,
            {chart_slice.url_param: chart_slice.name for chart_slice in SLICES},
        ),
        unknown_slice_error,
    )


def extract_parameter_names(url_param: Column) -> Column:
    """Extract the parameter names, in order, from a query string such as ``a=1&b=2``."""
    return regexp_extract_all(url_param, lit("(?:^|&)([^&=]+)="))


def extract_parameter_value(url_param: Column, name: str) -> Column:
    """Extract a parameter's value from a query string, or return null if it is missing or empty."""
    return nullif(
        regexp_extract(url_param, f"(?:^|&){re.escape(name)}=([^&]*)", 1), lit("")
    )


def get_implied_labels(slice_name: Column) -> dict[str, Column]:
    """Return the labels implied by a row's slice, with null for labels the slice does not filter on."""
    return {
        column: _map_values(
            slice_name,
            {
                chart_slice.name: chart_slice.labels.get(column)
                for chart_slice in SLICES
            },
        )
        for column in LABEL_COLUMNS
    }
