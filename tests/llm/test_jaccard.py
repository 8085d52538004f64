"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import jaccard
from marquee.llm.cliques import assured_similarity
from marquee.llm.jaccard import JaccardJoin
from marquee.llm.minhash import Banding, hash_shingles
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    colliding_columns_preserved,
    records,
    with_colliding_columns,
    generate_words,
)
from tests.rows import to_multiset


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.random()}"
    return edited


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    base_words = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 60)
    long_doc = generate_words(rng, 60_000)
    chain_words = [f"w{i}" for i in range(400)]
    boundary_words = [f"e{i}" for i in range(105)]
    texts = [
        *(apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(70)),
        *(shared_prefix + generate_words(rng, rng.randrange(1, 60)) for _ in range(30)),
        *(chain_words[start : start + 104] for start in range(0, 300, 10)),
        # Sharing 80 of 100 shingles is exactly at the threshold; 79 of 99 and 80 of 101 are just below it.
        *(boundary_words[:length] for length in (83, 84, 103, 104, 105)),
        *(generate_words(rng, 40) for _ in range(20)),
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:30_000] + generate_words(rng, 30_000),
    ]
    texts = [
        *map(" ".join, texts),
        *[" ".join(base_words)] * 80,
        *EDGE_CASE_TEXTS * 2,
        "one\n",
        "One",
        "\n".join(base_words),
    ]
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, -5))
    return [
        *doc_rows,
        *doc_rows[:9],
        (None, " ".join(base_words)),
        (None, "nobody's"),
        (None, "nobody's"),
        (3, "other"),
    ]


def shingle_set(text: str) -> set[tuple]:
    words = text.encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.fixture(scope="module")
def links(rows) -> dict[tuple[str, str], float]:
    shingles = {text: shingle_set(text) for _, text in rows if text is not None}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def groups(rows, links) -> dict[str, frozenset]:
    components = {text: frozenset([text]) for _, text in rows if text is not None}
    for a, b in links:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def min_doc_id(rows, texts):
    return min(
        (doc_id for doc_id, text in rows if text in texts and doc_id is not None),
        default=None,
    )


@pytest.mark.parametrize("block_texts", [512, 7, 3])
def test_classes_and_link_counts_match_brute_force(
    spark, request, rows, links, groups, block_texts
):
    if block_texts == 7:
        request.getfixturevalue("as_if_large")
    text_counts = Counter(text for _, text in rows)
    match_counts = Counter(text_counts)
    for a, b in links:
        match_counts.update({a: text_counts[b], b: text_counts[a]})
    expected = Counter(
        (
            (doc_id, doc_id, 0)
            if text is None
            else (doc_id, min_doc_id(rows, groups[text]), match_counts[text] - 1)
        )
        for doc_id, text in rows
    )
    assert (
        to_multiset(
            JaccardJoin(block_texts=block_texts).classes(
                with_colliding_columns(make_documents_df(spark, rows))
            )
        )
        == expected
    )


@given(st.lists(st.sets(st.integers(0, 60), max_size=8), min_size=3, max_size=3))
def test_assured_similarity_is_a_lower_bound_for_any_centre(diffs):
    first, second, centre = (set(range(40)) ^ diff for diff in diffs)
    bounds = (
        assured_similarity(np.array(list(shingles)), np.array(list(centre)))
        for shingles in (first, second)
    )
    assert len(first & second) / len(first | second) >= min(bounds)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of rows that each verification pass routes to its tiles."""
    row_counts, original_routes = [], jaccard._routes

    def spy_routes(members):
        row_counts.append(
            sum(
                route.partners
                for row in original_routes(members).collect()
                for route in row.routes
            )
        )
        return original_routes(members)

    monkeypatch.setattr(jaccard, "_routes", spy_routes)
    return row_counts


def test_clique_links_are_counted_without_pairwise_comparisons(spark, compared):
    rng = random.Random(2)
    original = generate_words(rng, 300)
    variants = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(400)]
    classes_df = JaccardJoin(block_texts=16).classes(
        make_documents_df(spark, enumerate(variants + variants[:50]))
    )
    assert to_multiset(classes_df, "class_id", "n_links") == {(0, 449): 450}
    assert compared == [0]


def make_templated_text(page_id: int, num_unique_words: int) -> str:
    """Build a text with 96 shared template shingles plus one shingle per unique word."""
    return " ".join(
        [
            *(f"t{i}" for i in range(100)),
            *(f"p{page_id}-{i}" for i in range(num_unique_words)),
        ]
    )


def test_pages_sharing_only_a_template_are_not_compared(spark, compared):
    # Two pages with 12 unique words each are exactly 0.8 similar. From 13 on they fall below the threshold
    # against each other, and from 25 on even against the bare template.
    unique_word_counts = [12, 12, 13, *[16] * 400, 24, *[25] * 100]
    pages_df = make_documents_df(
        spark,
        (
            (page_id, make_templated_text(page_id, count))
            for page_id, count in enumerate(unique_word_counts)
        ),
    )
    classes_df = JaccardJoin(block_texts=2).classes(pages_df)
    assert to_multiset(classes_df.filter("n_links > 0 OR class_id != doc_id")) == {
        (0, 0, 1): 1,
        (1, 0, 1): 1,
    }
    assert sum(compared) < 100 * len(unique_word_counts)


def test_dissimilar_variants_are_connected_through_the_original(spark, compared):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    variants = [*(apply_random_edits(rng, original, 6) for _ in range(400)), original]
    deduplicated_df = JaccardJoin(block_texts=2).deduplicate(
        make_documents_df(spark, enumerate(map(" ".join, variants)))
    )
    assert to_multiset(deduplicated_df, "doc_id") == {(0,): 1}
    # A text is compared with the hub of each of its neighbourhoods. Routing it to every block would take
    # 200 rows per text.
    hub_pass_rows, pairwise_pass_rows = compared
    assert hub_pass_rows < 20 * len(variants) and pairwise_pass_rows == 0


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows, links):
    expected = Counter(
        (*sorted(min_doc_id(rows, [text]) for text in pair), similarity)
        for pair, similarity in links.items()
    )
    assert 0.8 in links.values()
    assert (
        to_multiset(JaccardJoin(block_texts=16).pairs(make_documents_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("block_texts", [512, 2])
def test_deduplicate_keeps_one_full_row_per_class(spark, rows, groups, block_texts):
    deduplicated = records(
        JaccardJoin(block_texts=block_texts).deduplicate(
            with_colliding_columns(make_documents_df(spark, rows))
        )
    )
    expected = Counter(
        (min_doc_id(rows, group), group) for group in set(groups.values())
    )
    expected.update(row for row in rows if row[1] is None)
    assert (
        Counter((row["doc_id"], groups.get(row["text"])) for row in deduplicated)
        == expected
    )
    assert colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_classes_or_pairs(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).isEmpty()
    assert JaccardJoin().pairs(make_documents_df(spark, [])).isEmpty()


def test_banding_is_derived_from_target_recall():
    assert Banding.for_recall(0.8, 0.99, 128) == Banding(bands=16, rows=6)
    assert Banding(15, 6).recall(0.8) < 0.99
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    banding, collisions = Banding(46, 6), 0
    for pair_id in range(300):
        words = [f"{pair_id}-{i}".encode() for i in range(104)]
        keys = [
            banding.keys(hash_shingles(b" ".join(part), 5))
            for part in (words, words[:84])
        ]
        collisions += (keys[0] == keys[1]).sum()
    assert collisions / 300 / 46 == pytest.approx(0.8**6, rel=0.05)
