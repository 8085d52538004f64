"""Test that skew handling distributes hot keys across tasks and matches plain join and window results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from marquee.operators import skew
from marquee.operators.carry import with_previous, with_running_total
from marquee.operators.merge import merge_slices
from marquee.operators.ranking import Ranking
from marquee.schemas import RAW_CHART
from marquee.session import using_settings
from marquee.settings import BROADCAST_BYTES, ROWS_PER_SALT, ROWS_PER_TASK, TASK_SIZE
from tests.rows import to_multiset

NUM_ROWS = 30_000


@pytest.fixture
def many_tasks(spark):
    settings = {
        ROWS_PER_TASK.key: "2000",
        ROWS_PER_SALT.key: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(NUM_ROWS).select(key.alias("key"), col("id").alias("value"))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_lookup_distributes_hot_and_null_keys(spark, skewed, many_tasks):
    lookup_df = spark.range(500).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    baseline_df = skewed.join(lookup_df, "key", "left")
    result_df = skew.lookup(skewed, lookup_df, ["key"])
    assert to_multiset(result_df) == to_multiset(baseline_df)
    assert (
        max_partition_fraction(result_df)
        < 0.1
        < 0.3
        < max_partition_fraction(baseline_df)
    )


def test_group_aggregates_distribute_hot_and_null_keys(skewed, many_tasks):
    baseline_df = skew.with_window_aggregates(
        skewed, ["key"], least=F.min("value"), size=count("*")
    )
    result_df = skew.with_group_aggregates(
        skewed, ["key"], least=F.min("value"), size=count("*")
    )
    assert to_multiset(result_df) == to_multiset(baseline_df)
    assert (
        max_partition_fraction(result_df)
        < 0.1
        < 0.3
        < max_partition_fraction(baseline_df)
    )


def test_salted_join_is_correct_when_hot_keys_exceed_limit(
    spark, skewed, many_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    df = skewed.fillna(2)
    lookup_df = spark.range(5).select(col("id").alias("key"), F.hex("id").alias("name"))
    assert to_multiset(skew.salted_left_join(df, lookup_df, ["key"])) == to_multiset(
        df.join(lookup_df, "key", "left")
    )


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    wide_df = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    with using_settings(spark, {BROADCAST_BYTES.key: "5000"}):
        assert skew.fits_broadcast(wide_df.select("id"))
        assert not skew.fits_broadcast(wide_df)


def test_limits_derive_from_task_size_unless_overridden(spark):
    with using_settings(spark, {TASK_SIZE: "320KB", ROWS_PER_SALT.key: "7"}):
        assert [
            limit.get(spark)
            for limit in (ROWS_PER_TASK, ROWS_PER_SALT, BROADCAST_BYTES)
        ] == [1024, 7, 327_680]


def test_routes_each_period_to_exactly_one_plan(skewed, many_tasks):
    def tag_with_plan(plan):
        return lambda df: df.withColumn("plan", lit(plan))

    routed_df = skew.route_by_period_size(
        skewed.dropna(), "key", tag_with_plan("one_task"), tag_with_plan("many_tasks")
    )
    assert to_multiset(routed_df, "key", "value") == to_multiset(skewed.dropna())
    assert {
        key
        for key, plan in to_multiset(routed_df, "key", "plan")
        if plan == "many_tasks"
    } == {1}


def repartition_uniform_periods(spark) -> DataFrame:
    """Build 16 periods per core with 100 rows each and route them with a target task size of 10 rows."""
    num_periods = 16 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_periods).withColumn("period", col("id") % num_periods)
    with using_settings(spark, {TASK_SIZE: "3200b"}):
        return skew.route_by_period_size(
            df,
            "period",
            lambda small_df: small_df.withColumn("plan", lit("one_task")),
            lambda large_df: large_df.withColumn("plan", lit("many_tasks")),
        )


def test_periods_that_saturate_cores_are_split_only_for_memory_or_explicit_limit(
    spark, monkeypatch
):
    with using_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                16 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        assert set(to_multiset(repartition_uniform_periods(spark), "plan")) == {
            ("one_task",)
        }
        with using_settings(spark, {ROWS_PER_TASK.key: "10"}):
            assert set(to_multiset(repartition_uniform_periods(spark), "plan")) == {
                ("many_tasks",)
            }
        monkeypatch.setattr("marquee.settings._RESERVED_BYTES", 2**50)
        assert set(to_multiset(repartition_uniform_periods(spark), "plan")) == {
            ("many_tasks",)
        }


def test_periods_stay_distributed_with_low_shuffle_partition_count(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert max_partition_fraction(repartition_uniform_periods(spark)) < 0.25


def test_ranking_distributes_single_day_with_many_ties(skewed, many_tasks):
    df = skewed.withColumn("dt", lit("20240101"))
    ranking = Ranking(
        "dt", "key", {"shared": "average", "own": "ordinal"}, tie_break=["value"]
    )
    ranked_df = ranking.apply(df)
    assert to_multiset(ranked_df) == to_multiset(ranking.in_one_task(df))
    assert max_partition_fraction(ranked_df) < 0.1


def test_merge_distributes_single_day_with_hot_film_key(spark, skewed, many_tasks):
    raw_df = skewed.select(
        lit("20241005").alias("dt"),
        col("key").cast("string").alias("movie_cd"),
        F.hex("value").alias("movie_nm"),
        col("key").alias("audi_cnt"),
        when(col("value") % 7 == 0, "Y").alias("multi_movie_yn"),
    ).to(RAW_CHART)
    merged_df = merge_slices(raw_df)
    assert max_partition_fraction(merged_df) < 0.1
    with using_settings(spark, {ROWS_PER_TASK.key: str(NUM_ROWS)}):
        assert to_multiset(merged_df) == to_multiset(merge_slices(raw_df))


def test_previous_value_and_running_total_match_full_history_window(skewed):
    df = skewed.dropna().withColumn("instant", timestamp_seconds(col("value") * 7))
    window = Window.partitionBy("key").orderBy("instant")
    sparse_value = when(col("value") % 997 == 0, col("value"))
    previous = last(sparse_value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(
        with_previous(df, ["key"], "instant", sparse_value, "new")
    ) == to_multiset(df.withColumn("new", previous))
    running_total = F.sum("value").over(window)
    assert to_multiset(
        with_running_total(df, ["key"], "instant", "value", "new")
    ) == to_multiset(df.withColumn("new", running_total))
