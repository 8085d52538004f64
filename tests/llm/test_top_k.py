"""Test top-k search against brute-force scoring of all rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.impact_index import ImpactIndex
from marquee.llm.top_k import top_k_search
from tests.llm.samples import with_colliding_columns
from tests.rows import to_multiset

RNG = np.random.default_rng(10)
VECTORS_BY_DISTRIBUTION = {
    "dense": RNG.normal(0, 32, (3000, 64)),
    "sparse": RNG.exponential(200, (2000, 100)) * (RNG.random((2000, 100)) < 0.05),
    "tied": RNG.integers(-1, 2, (1000, 3)),
    "one giant": np.vstack([RNG.normal(0, 30, (500, 8)), np.full((1, 8), 10**9)]),
    "large": RNG.normal(0, 10**8, (500, 8)),
    "zero": np.zeros((20, 4)),
    "few": RNG.normal(0, 30, (2, 4)),
}


@pytest.mark.parametrize("shape", VECTORS_BY_DISTRIBUTION)
def test_index_search_matches_brute_force(shape):
    vectors = VECTORS_BY_DISTRIBUTION[shape].astype(np.int64)
    queries = np.vstack([vectors[-40:], -vectors[:5], 0 * vectors[:1]])
    actual = {
        query_id: list(zip(-scores, row_ids))
        for query_id, row_ids, scores in ImpactIndex(vectors).search(queries, 5)
    }
    assert actual == {
        i: sorted(zip(-(vectors @ query), range(len(vectors))))[:5]
        for i, query in enumerate(queries)
    }


def test_index_prunes_most_rows_before_rescoring():
    vectors = VECTORS_BY_DISTRIBUTION["dense"].astype(np.int64)
    assert all(
        len(candidates) < len(vectors) / 10
        for _, candidates in ImpactIndex(vectors).possible_members(vectors[:50], 5)
    )


def test_scores_beyond_int64_are_exact_and_overflow_only_when_returned(spark):
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": [1, 2, 3], "vector": [[2**60, 1], [1, 0], [1, 1]]})
    )
    assert to_multiset(
        top_k_search(vectors_df, vectors_df.filter("vec_id = 1"), 1)
    ) == {(1, 1, 3, 2**60 + 1): 1}
    with pytest.raises(Exception, match="OverflowError"):
        top_k_search(vectors_df, vectors_df, 1, skip_own=False).collect()


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_across_shards_and_query_blocks_matches_brute_force(spark, skip_own):
    valid_vectors = dict(
        enumerate(
            [*VECTORS_BY_DISTRIBUTION["tied"][:300].tolist(), [], [5], [1, 1, 1, 9]],
            -100,
        )
    )
    input_rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (1, [99]),
        (None, [9, 9]),
        (1000, None),
        (1010, [9, None]),
    ]
    vectors_df = with_colliding_columns(
        spark.createDataFrame(
            pa.table(list(zip(*input_rows)), names=["vec_id", "vector"])
        )
    )
    result_df = top_k_search(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        4,
        skip_own=skip_own,
        shard_rows=40,
        block_queries=12,
    )
    expected = Counter()
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        candidate_ids = [
            candidate_id
            for candidate_id in valid_vectors
            if candidate_id != query_id or not skip_own
        ]
        top_matches = sorted(
            (
                -sum(
                    a * b
                    for a, b in zip(
                        valid_vectors[query_id], valid_vectors[candidate_id]
                    )
                ),
                candidate_id,
            )
            for candidate_id in candidate_ids
        )[:4]
        expected.update(
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_matches, 1)
        )
    assert to_multiset(result_df) == expected
