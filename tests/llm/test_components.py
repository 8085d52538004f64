"""Tests for connected components against a set-union reference implementation."""

import random
from collections import defaultdict

import pytest

from marquee.llm.components import connected_components
from marquee.schemas import LONG, schema_of
from tests.rows import to_multiset, table

EDGES_SCHEMA = schema_of(a=LONG, b=LONG)


def collect_components(spark, edges) -> set[frozenset]:
    assignment_counts = to_multiset(
        connected_components(
            table(spark, EDGES_SCHEMA, ({"a": a, "b": b} for a, b in edges)), "a", "b"
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in assignment_counts:
        nodes_by_component[component].add(node)
    assert set(assignment_counts.values()) <= {1} and all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
    return set(map(frozenset, nodes_by_component.values()))


def test_matches_reference_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(150)] + [(999, leaf) for leaf in range(500, 700)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1400, 1500)) for _ in range(300)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        component_by_node |= dict.fromkeys(
            component_by_node[a] | component_by_node[b],
            component_by_node[a] | component_by_node[b],
        )
    assert collect_components(spark, edges * 2) == set(component_by_node.values())


@pytest.mark.parametrize("links", [[], [(1, 1), (2, None), (None, None)]])
def test_returns_no_components_without_valid_edges(spark, links):
    assert collect_components(spark, links) == set()
