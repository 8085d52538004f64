"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Paths shrink geometrically
and the number of edges never grows. Edges are stored as ``(node, root)`` with ``root < node``.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from marquee.operators.skew import with_group_aggregates
from marquee.store.scratch import ScratchSpace, keep


def _build_edges(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    edges = (
        struct(col(node).alias("node"), col(root).alias("root"))
        for node, root in column_pairs
    )
    return df.select(inline(array(*edges)))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return _build_edges(edges, ("node", "root"), ("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], least=F.min("root")
    )
    larger_neighbours = neighbours.filter(col("root") > col("node"))
    return larger_neighbours.select(
        col("root").alias("node"), least("node", "least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["node"], least=F.min("root"))
    return (
        _build_edges(neighbours, ("node", "least"), ("root", "least"))
        .filter(col("node") != col("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("edges"), bool_or(col("root") < col("node")).alias("hangs")
        )
    )
    return nodes.filter(col("hangs") & (col("edges") > 1)).isEmpty()


def find_component_roots(links: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return ``(node, root)`` for every linked non-root node, where the root is its component's minimum node."""
    oriented_edges = links.filter(col(left_col) != col(right_col)).select(
        greatest(left_col, right_col).alias("node"),
        least(left_col, right_col).alias("root"),
    )
    steps = cycle([_large_star, _small_star])
    with ScratchSpace(links.sparkSession) as scratch:
        edges = scratch.keep(oriented_edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(next(steps)(edges))
        return keep(edges)
