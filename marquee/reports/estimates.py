"""Approximate reports that use small, mergeable sketches to avoid shuffling every value."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from marquee.functions.labels import FILM_KEY
from marquee.functions.timekeys import day_number, month_key
from marquee.operators.film_days import daily_audience, filter_with_film_code
from marquee.operators.ranking import get_top_n_per_group
from marquee.operators.skew import broadcast_period_summary
from marquee.schemas import LONG, STRING, schema_of
from marquee.sources.dumps import page_views
from marquee.store.scratch import keep

FILM_SKETCHES = schema_of(dt=STRING, slice_name=STRING, sketch=BinaryType())

# 2**14 HyperLogLog registers: at most 16 KB and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Binary search depth: each day's audience values are split into 2**8 quantile buckets.
_SEARCH_STEPS = 8


def _distinct_sketch(column: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)


def build_film_sketches(raw_df: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the films in each day and slice."""
    return (
        filter_with_film_code(raw_df)
        .groupBy("dt", "slice_name")
        .agg(_distinct_sketch(FILM_KEY).alias("sketch"))
    )


def estimate_distinct_films(sketches_df: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct films per slice, by month and overall (period ``all``)."""
    periods_df = sketches_df.withColumn(
        "period_key", explode(array(month_key(), lit("all")))
    )
    return periods_df.groupBy("slice_name", "period_key").agg(
        count("*").alias("days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("films"),
    )


def estimate_distinct_pages(lines_df: DataFrame) -> DataFrame:
    """Return total views per site and day, with daily and rolling 7-day estimates of distinct pages."""
    site_days = page_views(lines_df).groupBy("dt", "site")
    site_days = site_days.agg(
        F.sum("views").alias("views"), _distinct_sketch("title").alias("sketch")
    )
    rolling_window = (
        Window.partitionBy("site").orderBy(day_number()).rangeBetween(-6, 0)
    )
    return site_days.select(
        "dt",
        "site",
        "views",
        hll_sketch_estimate("sketch").alias("pages"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "pages_7_days"
        ),
    )


def audience_quantiles(raw_df: DataFrame) -> DataFrame:
    """Summarise audience values per month and slice: exact count, min and max, and approximate p50, p90 and p99."""
    non_null_df = raw_df.filter(col("audi_cnt").isNotNull())
    stats_df = non_null_df.groupBy(month_key().alias("month_key"), "slice_name").agg(
        count("*").alias("row_count"),
        F.min("audi_cnt").alias("lowest"),
        F.max("audi_cnt").alias("highest"),
        percentile_approx(
            "audi_cnt", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return stats_df.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def approximate_ranks(raw_df: DataFrame, exact_top_n: int = 10) -> DataFrame:
    """Estimate each film's daily rank to within 0.5% of the day's film count; the top ``exact_top_n`` are exact.

    Each day is summarised by its top audience values and 255 quantiles. Each row is ranked by binary search
    over the quantiles, which avoids sorting or shuffling the rows by day.
    """
    films_df = daily_audience(raw_df)
    num_buckets = 2**_SEARCH_STEPS
    audience = col("audience")
    probabilities = expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets))})"
    )
    quantiles_df = films_df.groupBy("dt").agg(
        count("*").alias("day_films"),
        percentile_approx(audience, probabilities, _QUANTILE_ACCURACY).alias("cuts"),
    )
    top_n_df = get_top_n_per_group(films_df, ["dt"], [audience.desc()], exact_top_n)
    top_n_df = top_n_df.groupBy("dt").agg(
        sort_array(collect_list(audience), asc=False).alias("leaders")
    )

    df = films_df.join(
        broadcast_period_summary(quantiles_df.join(top_n_df, "dt")), "dt"
    ).withColumn("passed", lit(0))
    for step in reversed(range(_SEARCH_STEPS)):
        probe = col("passed") + 2**step
        df = df.withColumn(
            "passed",
            when(get("cuts", probe - 1) <= audience, probe).otherwise(col("passed")),
        )
    estimated_rank = (
        col("day_films")
        + 1
        - greatest(ceil(col("day_films") * col("passed") / num_buckets), lit(1))
    )
    exact_rank = nullif(array_position("leaders", audience), lit(0))
    rank = coalesce(exact_rank, greatest(estimated_rank, lit(exact_top_n + 1))).cast(
        "int"
    )
    return df.select("dt", FILM_KEY, "audience", "day_films", rank.alias("approx_rank"))


def _frequent_titles(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of one partition. Views dropped from the summary are reported under a null title."""
    summary, total_views = None, 0
    for batch in batches:
        total_views += pc.sum(batch["views"]).as_py() or 0
        combined = pa.Table.from_batches(
            [batch, *(summary.to_batches() if summary else [])]
        )
        summary = combined.group_by("title", use_threads=False).aggregate(
            [("views", "sum")]
        )
        summary = pa.table(
            [summary["title"], summary["views_sum"]], schema=batch.schema
        )
        if summary.num_rows > max_counters:
            cutoff = pc.min(
                summary["views"].take(
                    pc.top_k_unstable(summary["views"], max_counters + 1)
                )
            )
            summary = summary.filter(pc.greater(summary["views"], cutoff))
            summary = pa.table(
                [summary["title"], pc.subtract(summary["views"], cutoff)],
                schema=batch.schema,
            )
    if summary is not None:
        dropped_views = total_views - (pc.sum(summary["views"]).as_py() or 0)
        yield from summary.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"title": None, "views": dropped_views}], summary.schema
        )


def heavy_hitters(lines_df: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find titles with at least ``1 / inverse_support`` of all views, in one pass without shuffling the long tail.

    Each task keeps ``4 * inverse_support`` counters, so totals are underestimated by at most a quarter of the
    threshold. No title that reaches the threshold is missed, and none below three quarters of it is reported.
    """
    max_counters = 4 * inverse_support
    views_df = page_views(lines_df).select("title", "views")
    summaries_df = views_df.mapInArrow(
        lambda batches: _frequent_titles(batches, max_counters),
        schema_of(title=STRING, views=LONG),
    )
    totals_df = keep(summaries_df.groupBy("title").agg(F.sum("views").alias("views")))
    totals_df = totals_df.withColumn(
        "all_views", totals_df.select(F.sum("views")).scalar()
    )
    is_heavy_hitter = col("views") >= col("all_views") * (
        1 / inverse_support - 1 / max_counters
    )
    return totals_df.filter(
        col("title").isNotNull() & (col("views") > 0) & is_heavy_hitter
    )
