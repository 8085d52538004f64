"""Forward fills and running totals per key that scale to keys with very long histories.

Rows are bucketed by minute. Each row combines a window over its own minute with a value carried over from earlier
minutes, so one window covers a single minute of a key and the other has one row per minute. The keys and timestamp
must uniquely identify a row. The input is read twice, so it should be materialised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    last,
    lit,
    max_by,
    unix_seconds,
    when,
)

_MINUTE_SECONDS = 60


def _epoch_minute(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / _MINUTE_SECONDS)


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the latest non-null ``value`` among the key's earlier rows."""
    bucket_keys = [*keys, "_minute"]
    bucketed = df.withColumns(
        {"_minute": _epoch_minute(timestamp_col), "_value": value}
    )
    carryover = (
        bucketed.groupBy(bucket_keys)
        .agg(
            max_by("_value", when(col("_value").isNotNull(), col(timestamp_col))).alias(
                "_closing"
            )
        )
        .select(
            *bucket_keys,
            last("_closing", ignorenulls=True)
            .over(_preceding_rows_window(keys, "_minute"))
            .alias("_handed_over")
        )
    )
    previous = coalesce(
        last("_value", ignorenulls=True).over(
            _preceding_rows_window(bucket_keys, timestamp_col)
        ),
        "_handed_over",
    )
    return bucketed.join(carryover, bucket_keys, "left").select(
        *df.columns, previous.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the running total of ``amount_col`` per key, including the current row."""
    bucket_keys = [*keys, "_minute"]
    bucketed = df.withColumn("_minute", _epoch_minute(timestamp_col))
    carryover = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum(amount_col).alias("_closing"))
        .select(
            *bucket_keys,
            F.sum("_closing")
            .over(_preceding_rows_window(keys, "_minute"))
            .alias("_handed_over")
        )
    )
    bucket_running_total = F.sum(amount_col).over(
        Window.partitionBy(bucket_keys).orderBy(timestamp_col)
    )
    total = bucket_running_total + coalesce("_handed_over", lit(0))
    return bucketed.join(carryover, bucket_keys, "left").select(
        *df.columns, total.alias(output_col)
    )
