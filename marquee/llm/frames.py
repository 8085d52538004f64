"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

ROW_COLUMN = "row"
_DIGEST_BYTES = 16


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working ``columns``, so that their names cannot collide."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append ``result_columns``, which replace any input columns of the same name."""
    input_columns = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_columns), *result_columns
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that adaptive query execution can split hot keys in a join on its grouping key.

    Spark splits a skewed join only if both sides come straight from a shuffle, not if one keeps its partitioning.
    """
    return aggregated_df.hint("rebalance")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hash of the text truncated to 128 bits, or null for null input."""
    return substring(unhex(sha2(text, 256)), 1, _DIGEST_BYTES)


def deterministic_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a uniform value in the open interval (0, 1), so that task retries give the same result."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52
