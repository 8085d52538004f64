"""Test sharding: weighted distribution, limited data movement on rebalancing, and contiguous slots."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from marquee.llm import queries
from marquee.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    read_shards,
    build_uniform_tree,
    select_shard,
    write_shards,
)
from marquee.session import using_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    colliding_columns_preserved,
    records,
    with_colliding_columns,
)
from tests.rows import to_multiset

NUM_KEYS = 90_000


def make_two_region_topology(
    *first_rack_shards: Shard, east: float | None = None, rack: float | None = None
) -> Branch:
    racks = [Branch("a", first_rack_shards, rack), Branch("b", [Shard(10)])]
    return Branch(
        "root",
        [
            Branch("east", racks, east),
            Branch("west", [Branch("a", [Shard(20), Shard(21, 2)])]),
        ],
    )


def count_shard_transitions(spark, old_tree: Branch, new_tree: Branch) -> Counter:
    shard_cols = [
        select_shard(col("id"), tree).alias(name)
        for name, tree in (("old", old_tree), ("new", new_tree))
    ]
    return Counter(
        {
            (old, new): count
            for old, new, count in spark.range(NUM_KEYS)
            .groupBy(shard_cols)
            .count()
            .collect()
        }
    )


def get_shard_reassignments(
    spark, old_tree: Branch, new_tree: Branch
) -> set[tuple[int, int]]:
    return {
        (old, new)
        for old, new in count_shard_transitions(spark, old_tree, new_tree)
        if old != new
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = make_two_region_topology(Shard(0, 0.5), Shard(1, 4.5), Shard(2, 0))
    sizes = {
        shard: count
        for (shard, _), count in count_shard_transitions(spark, tree, tree).items()
    }
    assert sizes == pytest.approx(
        {0: 5_000, 1: 45_000, 10: 10_000, 20: 10_000, 21: 20_000}, rel=0.05
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    moved_counts = {
        move: count
        for move, count in count_shard_transitions(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if move[0] != move[1]
    }
    assert moved_counts == pytest.approx(
        {(old, 8): NUM_KEYS / 72 for old in range(8)}, rel=0.12
    )


def test_rebalancing_stays_within_fixed_weight_branch(spark):
    one_shard = [Shard(0)]
    two_shards = [Shard(0), Shard(1)]
    assert get_shard_reassignments(
        spark,
        make_two_region_topology(*one_shard),
        make_two_region_topology(*two_shards, rack=1),
    ) == {(0, 1)}
    assert get_shard_reassignments(
        spark,
        make_two_region_topology(*one_shard),
        make_two_region_topology(*two_shards, east=2),
    ) == {(0, 1), (10, 0), (10, 1)}
    assert all(
        new < 20
        for _, new in get_shard_reassignments(
            spark,
            make_two_region_topology(*one_shard),
            make_two_region_topology(*two_shards),
        )
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 40, "long " * 400_000]),
        *[(3, "again")] * 5,
        (None, "a"),
        (None, "b"),
    ]
    input_df = with_colliding_columns(make_documents_df(spark, rows)).withColumn(
        "slot", lit("old")
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "29"}):
        write_shards(input_df, str(tmp_path), build_uniform_tree(5))
    stored_rows = records(read_shards(spark, str(tmp_path)))
    assert Counter((row["doc_id"], row["text"]) for row in stored_rows) == Counter(
        rows
    ) and colliding_columns_preserved(stored_rows)
    for shard, size in Counter(row["shard"] for row in stored_rows).items():
        files = sorted(tmp_path.glob(f"rows/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
    assert {row["location"] for row in stored_rows if row["shard"] == 4} == {
        "region1/rack2"
    }
    assert to_multiset(
        assign_shards(input_df.coalesce(1), build_uniform_tree(5))
    ) == Counter(tuple(row.values()) for row in stored_rows)


def test_invalid_topology_is_rejected(spark):
    for children, weight in (
        ([Shard(0), Shard(0)], None),
        ([Shard(0, -1)], None),
        ([Shard(0, 0)], 1),
    ):
        with pytest.raises(ValueError, match="'rack' need"):
            Branch("rack", children, weight)
    with pytest.raises(ValueError, match="a number of its own"):
        assign_shards(make_documents_df(spark, []), make_two_region_topology(Shard(20)))
    with pytest.raises(ValueError, match="no shard"):
        assign_shards(make_documents_df(spark, []), build_uniform_tree(0))


def test_sample_documents_round_trip_through_shards(spark, small_tables):
    sample = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in sample
    ]
    sharded_df = queries.sharded_documents(spark, small_tables).filter(
        "shard < 8 AND grown_shard IN (shard, 8)"
    )
    assert to_multiset(sharded_df, "doc_id", "size", "text_crc32") == Counter(expected)
