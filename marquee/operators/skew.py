"""Handle data skew, where one day or key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never splits a
window. These operators run a cheap profiling query on their input and choose a plan from the result. Profiling only
affects partitioning: every row is processed, and all plans give the same result. Because the input is read more
than once, it should be a materialized table or a simple selection from one.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marquee.schemas import scalar_columns
from marquee.settings import (
    BROADCAST_BYTES,
    ROWS_PER_SALT,
    ROWS_PER_TASK,
    max_rows_in_memory,
    get_size_bytes,
)

Transform = Callable[[DataFrame], DataFrame]

MAX_SALT_BUCKETS = 65_536
# Caps the broadcast list of hot keys. Any key left out holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 65_536

# Periods are hash-partitioned, which balances the load only if each task gets several.
_PERIODS_PER_TASK = 4
# At this many tasks per period, most periods get their own task; additional tasks would be empty.
_TASKS_PER_PERIOD = 2
# Hot key detection expects to sample this many rows per full salt bucket.
_MIN_HOT_KEY_SAMPLES = 50
_BYTES_PER_FIELD = 16
_KEY, _SALTS, _SALT = "_key", "_salts", "_salt"


def broadcast_period_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a table with a fixed row count per day, week or month, whose size is independent of data volume."""
    return broadcast(summary)


def route_by_period_size(
    rows: DataFrame, period: str, small_plan: Transform, large_plan: Transform
) -> DataFrame:
    """Count rows per period, then apply ``small_plan`` to periods that fit in one task and ``large_plan`` to the rest.

    A period also fits if it is small relative to the average shuffle partition, or to both a core's share of the rows
    and its memory. In that case the other periods keep all cores busy, and splitting it would only add shuffles.
    ``small_plan`` receives rows partitioned by period, with extra partitions if the default ones would be too large.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(period).count().collect()
    total_rows = sum(count for _, count in counts)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_core = min(
        total_rows / spark.sparkContext.defaultParallelism, max_rows_in_memory(spark)
    )
    threshold = max(
        ROWS_PER_TASK.get(spark),
        max(total_rows / partitions, rows_per_core) / _PERIODS_PER_TASK,
    )
    large_periods = [key for key, count in counts if count > threshold]
    num_tasks = min(
        total_rows // ROWS_PER_TASK.get(spark), len(counts) * _TASKS_PER_PERIOD
    )

    def repartition_by_period(df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_tasks, period)
            if num_tasks > partitions
            else df.repartition(period)
        )

    if not large_periods:
        return small_plan(repartition_by_period(rows))
    if len(large_periods) == len(counts):
        return large_plan(rows)
    is_large = coalesce(col(period).isin(large_periods), lit(False))
    return small_plan(repartition_by_period(rows.filter(~is_large))).unionByName(
        large_plan(rows.filter(is_large))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the measured size of ``table`` is within the limit."""
    if get_size_bytes(table.sparkSession, "spark.sql.autoBroadcastJoinThreshold") < 0:
        return False
    row_text = concat_ws("", *(col(column).cast("string") for column in table.columns))
    size_bytes = table.select(
        F.sum(octet_length(row_text) + _BYTES_PER_FIELD * len(table.columns))
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES.get(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within the limit."""
    return broadcast(table) if fits_broadcast(table) else table


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast("string") for key in keys)).alias(_KEY)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each key that needs multiple salt buckets, or None if no key does."""
    rows_per_salt = ROWS_PER_SALT.get(rows.sparkSession)
    fraction = min(_MIN_HOT_KEY_SAMPLES / rows_per_salt, 1.0)
    num_salts = least(
        ceil(F.count("*") / (fraction * rows_per_salt)), lit(MAX_SALT_BUCKETS)
    ).cast("int")
    salt_counts = (
        rows.select(keys)
        .sample(fraction, seed=0)
        .groupBy(_key_hash(keys))
        .agg(num_salts.alias(_SALTS))
    )
    hot_keys = (
        salt_counts.filter(col(_SALTS) > 1)
        .orderBy(desc(_SALTS))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(rows.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        rows.select("*", _key_hash(keys))
        .join(hot_keys, _KEY, "left")
        .fillna({_SALTS: 1})
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash a row's scalar columns together with its input partition ID.

    The partition ID spreads out duplicate rows. Unlike a random salt, the hash is deterministic across task retries.
    """
    return xxhash64(spark_partition_id(), *scalar_columns(rows.schema))


def _add_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    salt = pmod(_row_hash(rows), col(_SALTS))
    return _with_salt_counts(rows, hot_keys, keys).withColumn(
        _SALT, when(col(_SALTS) > 1, salt).otherwise(0).cast("int")
    )


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` of any size that has at most one row per key. Null keys never match.

    Hot keys are salted to spread their rows across tasks, and the matching ``table`` row is replicated per salt.
    """
    keys = list(keys)
    columns = rows.columns + [column for column in table.columns if column not in keys]
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(table, keys, "left").select(columns)
    salt_values = explode(sequence(lit(0), col(_SALTS) - 1)).alias(_SALT)
    replicated = _with_salt_counts(table, hot_keys, keys).select(
        *table.columns, salt_values
    )
    return (
        _add_salt(rows, hot_keys, keys)
        .join(replicated, [*keys, _SALT], "left")
        .select(columns)
    )


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``salted_left_join``, but broadcast ``table`` when it is small enough, to avoid shuffling ``rows``."""
    if not fits_broadcast(table):
        return salted_left_join(rows, table, keys)
    return rows.join(broadcast(table), list(keys), "left").select(
        *rows.columns, *table.drop(*keys).columns
    )


def _has_key(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def with_window_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``with_group_aggregates``, but without skew handling. Each group must fit in one task."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {
            name: when(_has_key(keys), expr.over(window))
            for name, expr in aggregates.items()
        }
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Rows with a null key belong to no group and get nulls.

    Regular groups use a window. Hot keys are salted and get their values from a broadcast table with one
    pre-aggregated row per key.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return with_window_aggregates(rows, keys, **aggregates)
    is_hot = col(_SALTS) > 1
    window = Window.partitionBy(*keys, _SALT)
    hot_key_aggs = (
        _with_salt_counts(rows, hot_keys, keys)
        .filter(is_hot)
        .groupBy(keys)
        .agg(*(expr.alias(f"_hot_{name}") for name, expr in aggregates.items()))
    )
    agg_cols = [
        when(is_hot, col(f"_hot_{name}"))
        .when(_has_key(keys), expr.over(window))
        .alias(name)
        for name, expr in aggregates.items()
    ]
    return (
        _add_salt(rows, hot_keys, keys)
        .join(broadcast(hot_key_aggs), keys, "left")
        .select(*rows.columns, *agg_cols)
    )
