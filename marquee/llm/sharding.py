"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

See Weil et al., "CRUSH" (SC 2006). At each level, the row's key and each child's name are hashed to an exponentially
distributed score whose rate is the child's weight, and the lowest score is selected. Scores are independent of
siblings, so when weights change, rows move only into or out of the changed subtrees, never between two others.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    elt,
    floor,
    lit,
    log,
    map_from_arrays,
    struct,
    xxhash64,
)

from marquee.llm.frames import ROW_COLUMN, wrap_rows, unwrap_rows, deterministic_uniform
from marquee.store.folders import WRITE_OPTIONS


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A weight of 0 drains it."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        """The identifier hashed during shard selection."""
        return str(self.number)


class Branch:
    """An internal node: the root, a region or a rack. ``weight`` defaults to the sum of its children's weights.

    A branch with an explicit weight receives the same rows regardless of changes to its descendants.
    """

    def __init__(
        self,
        name: str,
        children: Sequence["Branch | Shard"],
        weight: float | None = None,
    ):
        weights = [child.weight for child in children]
        self.name = name
        self.weight = sum(weights) if weight is None else weight
        self.children = [child for child in children if child.weight > 0]
        if len({child.name for child in children}) < len(children):
            raise ValueError(f"the children of {name!r} need different names")
        if (
            not all(0 <= value < math.inf for value in [self.weight, *weights])
            or self.weight
            and not self.children
        ):
            raise ValueError(
                f"{name!r} needs finite weights of at least 0, and a child that can take its rows"
            )


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Branch:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases the
    region's weight, and the incoming rows are distributed across all of its shards.
    """
    level: list = [Shard(number) for number in range(n_shards)]
    for level_name, fanout in (("rack", shards_per_rack), ("region", racks_per_region)):
        level = [
            Branch(f"{level_name}{i // fanout}", level[i : i + fanout])
            for i in range(0, len(level), fanout)
        ]
    return Branch("root", level)


def _iter_leaves(
    node: Branch | Shard, path: tuple = (), fraction: float = 1.0
) -> Iterator[tuple[int, tuple, float]]:
    """Yield the number, tree path and expected fraction of rows for each active shard."""
    if isinstance(node, Shard):
        yield node.number, path, fraction
        return
    total_weight = sum(child.weight for child in node.children)
    for child in node.children:
        yield from _iter_leaves(
            child, (*path, child.name), fraction * child.weight / total_weight
        )


def select_shard(key: Column, node: Branch | Shard, path: str = "") -> Column:
    """Return the shard number for a key. Hashes are evaluated only along the selected path through the tree.

    Keys are hashed as strings, so widening an id's type does not change its shard. All null keys go to one shard.
    """
    if isinstance(node, Shard):
        return lit(node.number)
    if not node.children:
        raise ValueError("the tree has no shard that can take rows")
    paths = [f"{path}/{child.name}" for child in node.children]
    samples = [
        deterministic_uniform(lit(child_path), key.cast("string"))
        for child_path in paths
    ]
    scores = [
        -log(sample) / child.weight
        for sample, child in zip(samples, node.children, strict=True)
    ]
    candidates = array(
        *(
            struct(score.alias("time"), lit(i).alias("child"))
            for i, score in enumerate(scores, 1)
        )
    )
    child_shards = (
        select_shard(key, child, child_path).cast("string")
        for child, child_path in zip(node.children, paths, strict=True)
    )
    return elt(array_min(candidates)["child"], *child_shards).cast("int")


def _lookup_by_shard(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("shard")
    ]


def assign_shards(
    df: DataFrame, tree: Branch, key: str = "doc_id", order_by: str | None = None
) -> DataFrame:
    """Add each row's ``shard``, that shard's ``location`` in the tree, and the row's position (``slot``) within it.

    Slots are consecutive from 0 and ordered by a hash of ``order_by``, giving each shard a pseudorandom row order.
    ``order_by`` defaults to the key; pass an id column if many rows share a key. Ties are broken by row content, and
    duplicate rows get adjacent slots. To avoid sorting a whole shard in one task, each task sorts one hash range and
    offsets its slots by the number of preceding rows, counted from these two columns alone. Rows are shuffled once.
    Null keys share one shard, other columns are unrestricted, and empty input produces empty output.
    """
    leaves = list(_iter_leaves(tree))
    if len({number for number, _, _ in leaves}) < len(leaves):
        raise ValueError("every shard needs a number of its own")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_counts = {
        number: math.ceil(fraction * n_partitions) for number, _, fraction in leaves
    }
    first_partition = dict(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
    )

    sort_key = deterministic_uniform(lit("slot"), col(order_by or key).cast("string"))
    assigned_df = wrap_rows(df, shard=select_shard(col(key), tree), draw=sort_key)
    assigned_df = assigned_df.withColumn(
        "part",
        _lookup_by_shard(first_partition)
        + floor(col("draw") * _lookup_by_shard(partition_counts)).cast("int"),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = broadcast(
        assigned_df.groupBy("shard", "part")
        .count()
        .select("part", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(
            "draw", xxhash64(col(ROW_COLUMN).cast("string"))
        )
    )
    location = _lookup_by_shard(
        {number: "/".join(path[:-1]) for number, path, _ in leaves}
    )
    numbered_df = assigned_df.join(offsets_df, "part").repartitionById(
        sum(partition_counts.values()), "part"
    )
    numbered_df = numbered_df.withColumns(
        {"location": location, "slot": col("start") + row_number - 1}
    )
    return unwrap_rows(numbered_df, "shard", "location", "slot")


def write_shards(
    df: DataFrame,
    folder: str,
    tree: Branch,
    key: str = "doc_id",
    order_by: str | None = None,
) -> None:
    """Write the result of ``assign_shards`` to a new ``folder``, as ``rows/shard=N/`` with its files in slot order."""
    assigned_df = assign_shards(df, tree, key, order_by)
    sorted_df = assigned_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.options(**WRITE_OPTIONS).partitionBy("shard").parquet(
        f"{folder}/rows"
    )
    assigned_df.limit(0).write.options(**WRITE_OPTIONS).parquet(f"{folder}/schema")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_shards`` output, even if empty. Fails on incomplete output because the schema is written last."""
    schema = spark.read.parquet(f"{folder}/schema").schema
    return spark.read.schema(schema).parquet(f"{folder}/rows").to(schema)
