"""Skew-aware ranking within each day.

A window partitioned by day sorts the whole day in one task, so it is used only for days with a small row count.
Larger days are ranked with plans that distribute their rows across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    rank,
    shiftright,
    signum,
    spark_partition_id,
    when,
)

from marquee.operators.skew import (
    route_by_period_size,
    lookup,
    broadcast_period_summary,
)
from marquee.store.scratch import keep

# Each tie rule computes the rank of tied rows from their first position, last position and dense rank.
SHARED_RANKS: dict[str, Callable[[Column, Column, Column], Column]] = {
    "average": lambda first, last, dense_rank: shiftright(first + last, 1),
    "min": lambda first, last, dense_rank: first,
    "max": lambda first, last, dense_rank: last,
    "dense": lambda first, last, dense_rank: dense_rank,
}
ORDINAL = "ordinal"


@dataclass(frozen=True)
class Ranking:
    """Exact ranks by descending integer ``measure`` within ``period``. A null measure gets null ranks.

    ``columns`` maps each output column to its tie rule. With ``average``, tied rows get their average
    position, rounded down: 90, 70, 70, 70, 50 rank 1, 3, 3, 3, 5. ``ordinal`` breaks ties using ``tie_break``.
    """

    period: str
    measure: str
    columns: Mapping[str, str]
    tie_break: Sequence[str] = ()

    def __post_init__(self):
        if unknown := set(self.columns.values()) - {*SHARED_RANKS, ORDINAL}:
            raise ValueError(
                f"unknown tie rule {sorted(unknown)}; choose from {[*SHARED_RANKS, ORDINAL]}"
            )
        if self._numbers_rows and not self.tie_break:
            raise ValueError(
                "ordinal ranks need a tie_break, or they would depend on the order of the rows"
            )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add rank columns to a materialized table, choosing a plan by each period's row count."""
        return route_by_period_size(
            df, self.period, self.in_one_task, self.across_tasks
        )

    def in_one_task(self, df: DataFrame) -> DataFrame:
        """Rank small periods with window functions, sorting each period in a single task."""
        period_window = Window.partitionBy(self.period)
        by_value = period_window.orderBy(desc_nulls_last(self.measure))
        numbered = df.withColumn(
            "_position", F.row_number().over(period_window.orderBy(*self._order()))
        )
        rank_cols = self._shared(
            rank().over(by_value),
            count("*").over(by_value),
            F.dense_rank().over(by_value),
        )
        return self._finished(numbered.select("*", *rank_cols), df.columns)

    def across_tasks(self, df: DataFrame) -> DataFrame:
        """Rank large periods across multiple tasks.

        Tied ranks depend only on the row count per value. Only those counts are sorted, and the ranks are then
        joined back to the rows, so even a value shared by a third of all rows does not cause skew.
        """
        numbered = (
            add_row_numbers(df, self.period, self._order(), "_position")
            if self._numbers_rows
            else df
        )
        keys = [self.period, self.measure]
        value_counts = (
            numbered.dropna(subset=keys).groupBy(keys).agg(count("*").alias("_tied"))
        )
        cumulative = running_sums(
            value_counts, [self.period], self.measure, _last=col("_tied"), _group=lit(1)
        )
        rank_cols = self._shared(
            col("_last") - col("_tied") + 1, col("_last"), col("_group")
        )
        return self._finished(
            lookup(numbered, keep(cumulative.select(*keys, *rank_cols)), keys),
            df.columns,
        )

    @property
    def _numbers_rows(self) -> bool:
        return ORDINAL in self.columns.values()

    def _order(self) -> list[Column]:
        return [desc_nulls_last(self.measure), *map(asc, self.tie_break)]

    def _shared(self, first: Column, last: Column, dense_rank: Column) -> list[Column]:
        rules = {name: rule for name, rule in self.columns.items() if rule != ORDINAL}
        return [
            SHARED_RANKS[rule](first, last, dense_rank).alias(name)
            for name, rule in rules.items()
        ]

    def _finished(self, ranked: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        has_measure = col(self.measure).isNotNull()
        rank_cols = [
            when(has_measure, col("_position" if rule == ORDINAL else name))
            .cast("int")
            .alias(name)
            for name, rule in self.columns.items()
        ]
        return ranked.select(*input_cols, *rank_cols)


def _measure_bucket(measure: str) -> Column:
    """Return an order-preserving bucket ID. Buckets span about 1,000 values near zero and 0.1% at large values."""
    value = col(measure).cast("double")
    return floor(signum(value) * log1p(F.abs(value) / 2**20) * 2**10)


def running_sums(
    df: DataFrame, keys: Sequence[str], measure: str, **amounts: Column
) -> DataFrame:
    """Compute running sums of ``amounts`` by descending ``measure``. ``df`` must have one row per group and value.

    Sums are computed within each bucket and then across buckets, so neither window holds an entire group.
    """
    bucketed = df.withColumns(
        {"_band": coalesce(_measure_bucket(measure), lit(0)), **amounts}
    )
    higher_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "_band",
            *(
                F.sum(name).over(higher_buckets).alias(f"_above_{name}")
                for name in amounts
            ),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(desc(measure))
    sums = {
        name: coalesce(f"_above_{name}", lit(0)) + F.sum(name).over(bucket_window)
        for name in amounts
    }
    return (
        bucketed.join(offsets, [*keys, "_band"])
        .withColumns(sums)
        .select(*df.columns, *amounts)
    )


def add_row_numbers(
    df: DataFrame, period: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each period. ``order_by`` must define an ordering with no ties.

    Rows are range-partitioned evenly, so a large period spans many tasks. Range boundaries are sampled and could
    change on recomputation, so the partitions are materialized before their offsets are calculated.
    """
    ranges = df.repartitionByRange(period, *order_by).sortWithinPartitions(
        period, *order_by
    )
    ranges = keep(
        ranges.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    preceding_ranges = (
        Window.partitionBy(period)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("_rows").over(preceding_ranges), lit(0)) + 1 - col("_first")
    offsets = (
        ranges.groupBy(period, "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(period, "_range", offset.alias("_offset"))
    )
    # Safe to broadcast: one row per period, plus at most one per range boundary.
    numbered = ranges.join(broadcast_period_summary(offsets), [period, "_range"])
    return numbered.select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, sorted by ``order_by``, with the row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], *recency_cols: str
) -> DataFrame:
    """Return the latest row per group according to ``recency_cols``."""
    return get_top_n_per_group(
        df, keys, [desc(column) for column in recency_cols], 1
    ).drop("place")
