"""Helpers for comparing a Spark result with a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.sources.tables import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_sql(query: str, data_dir: str) -> pd.DataFrame:
    """Run ``query`` in DuckDB and return the result as a pandas DataFrame."""
    return connect(data_dir).sql(query).to_arrow_table().to_pandas()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, type_names, strict=True))


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match DuckDB's result. Only floats use a tolerance."""
    actual = result_df.toArrow()
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        for row_index, pair in enumerate(
            zip(
                _to_comparable_values(actual[name]),
                _to_comparable_values(expected[name]),
                strict=True,
            )
        ):
            assert _values_match(
                *pair
            ), f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
