"""Connected components by iterative graph contraction, using only DataFrame operations.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node is labelled with the
minimum of itself and its neighbours under some ordering, which merges nodes but never separate components. With random
orderings the graph shrinks geometrically, so later iterations are very cheap. Both sides of every join are
materialised, which lets adaptive query execution (AQE) split the edges of a high-degree node across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from marquee.store.scratch import ScratchSpace, keep

# Reuse each ordering for a few steps: a hub takes its minimum neighbour's label, which then propagates to the others.
_STEPS_PER_ORDER = 3


def _node_sort_key(node: Column, step: int) -> Column:
    seed = step // _STEPS_PER_ORDER
    return xxhash64(lit(seed), node) if seed else node


def _build_edges(links: DataFrame, left_column: str, right_column: str) -> DataFrame:
    endpoints = least(left_column, right_column).alias("low"), greatest(
        left_column, right_column
    ).alias("high")
    return (
        links.filter(col(left_column) != col(right_column))
        .select(*endpoints)
        .distinct()
    )


def _assign_component_ids(edges: DataFrame, step: int) -> DataFrame:
    low, high = col("low"), col("high")
    min_endpoint = when(
        _node_sort_key(low, step) <= _node_sort_key(high, step), low
    ).otherwise(high)
    candidates = edges.select(
        explode(array(low, high)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", _node_sort_key(col("offer"), step)).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges.join(labels.toDF("low", "left"), "low").join(
        labels.toDF("high", "right"), "high"
    )
    return _build_edges(relabelled, "left", "right")


def _remap_component_ids(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    joined = labels.join(next_labels.toDF("component", "last"), "component", "left")
    return joined.select("node", coalesce("last", "component").alias("component"))


def connected_components(
    links: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another. The component id is one of its node ids.

    Duplicate edges count once. Self-loops and edges with a null endpoint are ignored.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        edges, label_history = (
            scratch.keep(_build_edges(links, left_column, right_column)),
            [],
        )
        while not edges.isEmpty():
            label_history.append(
                scratch.keep(_assign_component_ids(edges, len(label_history)))
            )
            edges = scratch.keep(_contract_edges(edges, label_history[-1]))
        labels = (
            label_history.pop()
            if label_history
            else _assign_component_ids(edges.limit(0), 0)
        )
        while label_history:
            labels = _remap_component_ids(label_history.pop(), labels)
        return keep(labels)
