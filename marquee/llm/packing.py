"""Best-fit packing of documents into training sequences, keeping related documents in separate sequences.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer than a sequence are
split. Chunks are hash-partitioned into *pools* of bounded size, which distributes a dominant source or cluster
evenly. Each pool is then packed independently, using chunk lengths rather than the tokens themselves.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marquee.llm.batches import limit_arrow_batch_size
from marquee.operators.skew import broadcast_if_small
from marquee.store.scratch import keep

_BINS_PER_POOL = 1 << 32


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int
    clusters: int


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source bit, cluster bit)`` chunk, in input order.

    Each chunk goes to the fullest bin that fits it without a source or cluster conflict. Ties go to the oldest bin.
    """
    open_bins: list[_Bin] = []
    n_bins = 0
    for size, source_bit, cluster_bit in chunks:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            if not (
                open_bins[index].sources & source_bit
                or open_bins[index].clusters & cluster_bit
            ):
                best_bin = open_bins.pop(index)
                break
        else:
            best_bin = _Bin(capacity, n_bins, 0, 0)
            n_bins = n_bins + 1
        yield best_bin.number, capacity - best_bin.room
        if best_bin.room > size:
            insort(
                open_bins,
                _Bin(
                    best_bin.room - size,
                    best_bin.number,
                    best_bin.sources | source_bit,
                    best_bin.clusters | cluster_bit,
                ),
            )


def _assign_bit_masks(values: pa.ChunkedArray) -> Iterator[int]:
    """Map each distinct value in a pool to a unique single-bit mask, and nulls to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("id", "token_start", "source", "cluster")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    chunks = zip(
        pool["n_tokens"].to_pylist(),
        _assign_bit_masks(pool["source"]),
        _assign_bit_masks(pool["cluster"]),
        strict=True,
    )
    bin_numbers, offsets = np.array(list(pack_best_fit(chunks, capacity))).T
    placements = pool.append_column(
        "bin_id", pa.array(pool["pool"].to_numpy() * _BINS_PER_POOL + bin_numbers)
    )
    return placements.append_column("bin_offset", pa.array(offsets)).drop_columns(
        "pool"
    )


def _assign_pools(chunks_df: DataFrame, pool_pieces: int) -> DataFrame:
    """Assign chunks to pools by content hash. Pools oversized by many duplicate rows are redistributed by row ID."""
    # Materialising computes the lengths, which may require tokenizing every text.
    with limit_arrow_batch_size(chunks_df.sparkSession):
        indexed_df = keep(chunks_df.withColumn("serial", monotonically_increasing_id()))
    n_pools = lit(max(math.ceil(indexed_df.count() / pool_pieces), 1))
    pooled_df = indexed_df.withColumn(
        "pool", pmod(xxhash64(*chunks_df.columns), n_pools)
    )
    oversized_pools_df = keep(
        pooled_df.groupBy("pool").count().filter(col("count") > 2 * pool_pieces)
    )
    pool_id = when(col("count").isNull(), col("pool")).otherwise(
        pmod(xxhash64("serial"), n_pools)
    )
    return pooled_df.join(
        broadcast_if_small(oversized_pools_df), "pool", "left"
    ).select(*chunks_df.columns, pool_id.alias("pool"))


def pack_documents(
    documents_df: DataFrame,
    capacity: int,
    *,
    id_column: str = "doc_id",
    length: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster",
    pool_pieces: int = 8192,
) -> DataFrame:
    """Pack all tokens into bins of ``capacity``, with at most one chunk per ``source`` and per ``cluster`` in a bin.

    Returns one row per chunk: the document ID, ``token_start`` within the document, ``n_tokens``, ``source``,
    ``cluster``, ``bin_id`` (unique but not consecutive) and ``bin_offset``. Long documents are split into full-size
    chunks and a remainder. Each pool of about ``pool_pieces`` chunks is packed with best-fit decreasing over all
    compatible open bins, with equal lengths ordered by ID. If a source has more chunks than the number of bins the
    tokens require, bins are left underfilled.

    A null source or cluster never conflicts. A document with a null or non-positive length yields one zero-token
    chunk. Null IDs and duplicate rows are packed like any other rows. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    total_tokens = greatest(col(length).cast("long"), lit(0))
    conflict_columns = col(source).alias("source"), col(cluster).alias("cluster")
    chunk_starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(capacity))
    chunks_df = (
        documents_df.select(
            col(id_column).alias("id"), total_tokens.alias("total"), *conflict_columns
        )
        .withColumn("token_start", explode(chunk_starts))
        .withColumn("n_tokens", least(col("total") - col("token_start"), lit(capacity)))
        .select("id", "token_start", "n_tokens", "source", "cluster")
    )
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in chunks_df.dtypes),
            "bin_id long",
            "bin_offset long",
        ]
    )
    placements_df = (
        _assign_pools(chunks_df, pool_pieces)
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), schema)
    )
    return placements_df.withColumnRenamed("id", id_column)


def build_packed_sequences(
    placements_df: DataFrame, tokens_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Build one sequence per ``bin_id``, with its token ``ids`` and the start offsets of its chunks (``boundaries``).

    ``tokens_df`` must have one row of ``ids`` per document. Chunks of documents missing from it are dropped.
    """
    chunk_token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunks_df = placements_df.filter("n_tokens > 0").join(
        tokens_df.select(id_column, "ids"), id_column
    )
    sorted_chunks = sort_array(
        collect_list(struct("bin_offset", chunk_token_ids.alias("ids")))
    ).alias("pieces")
    bins_df = chunks_df.groupBy("bin_id").agg(sorted_chunks)
    return bins_df.select(
        "bin_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.bin_offset").alias("boundaries"),
    )
