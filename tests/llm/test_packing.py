"""Test best-fit bin packing against a brute-force search over all bins."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

from marquee.llm.packing import pack_best_fit, pack_documents, build_packed_sequences
from marquee.schemas import LONG, STRING, schema_of
from tests.llm.samples import records, with_colliding_columns
from tests.rows import to_multiset, table

LENGTHS_SCHEMA = schema_of(doc_id=LONG, n_tokens=LONG, source=STRING, cluster=LONG)
BIN_CAPACITY = 100


def make_lengths_df(spark, rows):
    return with_colliding_columns(
        table(
            spark,
            LENGTHS_SCHEMA,
            (dict(zip(LENGTHS_SCHEMA.names, row)) for row in rows),
        )
    )


def collect_and_validate_bins(placements: list[dict]) -> list[list[dict]]:
    bins = defaultdict(list)
    for piece in sorted(
        placements, key=lambda piece: (piece["bin_offset"], piece["n_tokens"])
    ):
        bins[piece["bin_id"]].append(piece)
    for pieces in bins.values():
        *offsets, used_tokens = accumulate(
            (piece["n_tokens"] for piece in pieces), initial=0
        )
        assert (
            offsets == [piece["bin_offset"] for piece in pieces]
            and used_tokens <= BIN_CAPACITY
        )
        for conflict_col in ("source", "cluster"):
            values = [
                piece[conflict_col]
                for piece in pieces
                if piece[conflict_col] is not None
            ]
            assert len(set(values)) == len(values)
    return list(bins.values())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_fullest_compatible_bin(seed):
    rng, bins = random.Random(seed), []
    pieces = [
        (rng.randint(1, 70), 1 << rng.randrange(5), 1 << rng.randrange(90))
        for _ in range(400)
    ]
    for piece, placement in zip(
        pieces, pack_best_fit(pieces, BIN_CAPACITY), strict=True
    ):
        size, source, cluster = piece
        candidates = [
            (bin_id, used_tokens)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if (used_tokens := sum(other[0] for other in bin_pieces)) + size
            <= BIN_CAPACITY
            and all(source != other[1] and cluster != other[2] for other in bin_pieces)
        ]
        assert placement == max(candidates, key=lambda candidate: candidate[1])
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append(piece)


def test_best_fit_skips_fuller_bins_with_conflicts(spark):
    rows = [
        (1, 80, "a", 1),
        (2, 75, "b", 2),
        (3, 70, "c", 3),
        (4, 60, "d", 4),
        (5, 20, "a", 2),
        (6, 20, None, None),
    ]
    packed_df = pack_documents(make_lengths_df(spark, rows), BIN_CAPACITY).filter(
        "doc_id > 4"
    )
    assert set(to_multiset(packed_df, "doc_id", "bin_id", "bin_offset")) == {
        (5, 2, 70),
        (6, 0, 80),
    }


def test_packs_every_token_once_with_skewed_source_and_edge_cases(spark):
    rng = random.Random(6)
    rows = [
        (i, rng.randint(1, 150), f"s{i % 30}" if i % 3 else "hot", rng.randrange(900))
        for i in range(3000)
    ]
    rows += [
        (-1, 100_001, None, 1),
        (-2, 200, "a", None),
        (-3, 0, "a", 1),
        (-4, None, "a", 1),
        (None, 5, "a", 1),
    ]
    packed_df = pack_documents(
        make_lengths_df(spark, rows), BIN_CAPACITY, pool_pieces=1000
    )
    assert to_multiset(packed_df, "doc_id", "token_start", "n_tokens") == Counter(
        (doc_id, start, min((size or 0) - start, BIN_CAPACITY))
        for doc_id, size, _, _ in rows
        for start in range(0, size or 1, BIN_CAPACITY)
    )
    assert sum(row[1] or 0 for row in rows) > 0.95 * BIN_CAPACITY * len(
        collect_and_validate_bins(records(packed_df))
    )
    assert to_multiset(
        pack_documents(
            make_lengths_df(spark, rows[::-1]).repartition(5),
            BIN_CAPACITY,
            pool_pieces=1000,
        )
    ) == to_multiset(packed_df)


def test_duplicate_rows_are_distributed_across_pools(spark):
    placements = records(
        pack_documents(
            make_lengths_df(spark, [(1, 10, None, None)] * 1000),
            BIN_CAPACITY,
            pool_pieces=100,
        )
    )
    assert sum(map(len, collect_and_validate_bins(placements))) == 1000
    assert max(Counter(piece["bin_id"] >> 32 for piece in placements).values()) < 200


def test_packed_sequences_concatenate_piece_token_ids(spark):
    lengths_df = make_lengths_df(spark, [(1, 6, "a", 1), (2, 2, "b", 2)])
    tokens_df = lengths_df.withColumn(
        "ids", expr("sequence(doc_id * 10, doc_id * 10 + n_tokens - 1)")
    )
    actual = sorted(
        tuple(row.values())
        for row in records(
            build_packed_sequences(pack_documents(lengths_df, 4), tokens_df)
        )
    )
    assert actual == [(0, [10, 11, 12, 13], [0]), (1, [14, 15, 20, 21], [0, 2])]
