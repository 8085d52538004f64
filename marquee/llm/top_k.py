"""Exact top-k search by integer inner product.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard and
searches it for one query block, so neither side is broadcast or collected, and a task emits at most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from marquee.llm.impact_index import ImpactIndex
from marquee.store.scratch import keep

_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = "query_id long, id long, score long"


def quantise_vector(vector: Column, scale: int) -> Column:
    """Scale each component and round down. Return null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    valid_df = df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return keep(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> GroupedData:
    """Hash-partition rows by id and replicate them for every partition on the other side of the cogroup."""
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
    replicated_df = df.withColumn(
        partition_column, pmod(xxhash64("id"), lit(n_partitions)).cast("int")
    ).withColumn(replica_column, replica_id)
    return replicated_df.groupBy("shard", "block")


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    vectors = pa.concat_arrays([table["vector"].combine_chunks() for table in tables])
    sizes = vectors.value_lengths().to_numpy()
    value_mask = np.arange(sizes.max(initial=1)) < sizes[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return np.split(matrix, np.cumsum([len(table) for table in tables[:-1]]))


def _search_shard(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        vectors, queries = _to_padded_matrices(shard, block)
        index = ImpactIndex(vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for query_index, rows, scores in index.search(
                queries[start : start + _QUERY_BATCH_SIZE], k + skip_own
            ):
                hits = np.stack(
                    [
                        np.full(len(rows), query_ids[start + query_index]),
                        ids[rows],
                        scores,
                    ]
                )
                results.append(hits[:, hits[0] != hits[1]][:, :k] if skip_own else hits)
    return pa.table(
        list(np.hstack(results).astype(np.int64)), names=["query_id", "id", "score"]
    )


def top_k_search(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 16384,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, 1-based ``rank``, the row's id and ``score``.

    Both inputs need an integer id and an integer ``vector``. Ties go to the smaller id. ``skip_own`` excludes the row
    with the query's id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    minimum vector. Shorter vectors are zero-padded. A top score that overflows 64 bits raises an error rather than
    returning an incorrect value. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df = _select_valid_vectors(vectors_df, id_column, vector)
    queries_df = _select_valid_vectors(queries_df, id_column, vector)
    n_shards = max(math.ceil(vectors_df.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries_df.count() / block_queries), 1)
    hits_df = (
        _partition_and_replicate(vectors_df, "shard", n_shards, "block", n_blocks)
        .cogroup(
            _partition_and_replicate(queries_df, "block", n_blocks, "shard", n_shards)
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, skip_own), _HITS_SCHEMA
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = hits_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")
