"""Exact Jaccard verification of the candidate pairs between two blocks of texts, within a single task.

A tile has one row per text in the blocks ``low`` and ``high``, with its ``block``, ``node``, ``id``, number of
``copies``, band ``keys``, ``shingles``, and a bitmask of the ``bands`` assigned to this tile's neighbourhood. Edges
within a ``clique`` have already been counted.
"""

import numpy as np
import pyarrow as pa

from marquee.llm.minhash import unpack_shingle_sets

_COLUMN_BATCH_SIZE = 4096


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets indexed by ``left`` and those indexed by ``right``.

    Only elements in two or more sets get a column in the incidence matrix, so it stays narrow for near duplicates.
    """
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements)
    is_duplicate = np.diff(elements[sort_order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    set_indices = set_indices[sort_order[is_shared]]
    column_indices = np.cumsum(~equals_prev[is_shared]) - 1
    n_columns = int(column_indices[-1]) + 1 if len(column_indices) else 0

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_indices[batch_slice], column_indices[batch_slice] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _find_min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component. ``left`` and ``right`` index the edge endpoints."""
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(nodes))
    left = rank[left]
    right = rank[right]
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return sorted_nodes[parent[rank]]


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and Jaccard similarities of the matching pairs assigned to this tile."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    band_keys = (
        tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    band_matches = band_keys[left, None] == band_keys[None, right]
    is_candidate = band_matches.any(axis=2) & (
        tile["bands"].to_numpy()[left, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    clique = tile["clique"].to_numpy()
    is_candidate &= clique[left, None] != clique[right]
    if low == high:
        is_candidate &= left[:, None] < right

    sets = unpack_shingle_sets(tile["shingles"])
    sizes = np.array([len(hashes) for hashes in sets])
    intersection_sizes = _compute_intersection_sizes(sets, left, right)
    similarity = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= threshold))
    return left[rows], right[columns], similarity[rows, columns]


def linked_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, similarity = _find_similar_pairs(tile, threshold)
    ids = tile["id"]
    return pa.table(
        {
            "left_id": ids.take(left),
            "right_id": ids.take(right),
            "similarity": similarity,
        }
    )


def link_summary(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's number of matching rows and its component's minimum node, both within this tile."""
    left, right, _ = _find_similar_pairs(tile, threshold)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    has_match = match_counts > 0
    min_nodes = _find_min_connected_nodes(nodes, left, right)
    return pa.table(
        {
            "node": nodes[has_match],
            "reached": min_nodes[has_match],
            "links": match_counts[has_match].astype(np.int64),
        }
    )
