"""Jaccard upper bounds for pruning texts that share LSH buckets through a common template but are not near duplicates.

A shingle is *private* if it occurs in only one candidate text. Two texts with p1 <= p2 private shingles differ in at
least 2 * p1 shingles and share at most the s1 non-private shingles of the first. A text is flagged ``stranger`` if
s / (s + 2p) is below the threshold, so no two such texts can match each other. It is flagged ``loner`` if s / (s + p)
is also below the threshold, so it cannot match any candidate. The bounds need one count per shingle and no pairwise
comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marquee.llm.batches import sizes_to_offsets, iter_row_chunks
from marquee.llm.minhash import unpack_shingle_sets

_SHINGLE_BATCH_SIZE = 1 << 20


def _preaggregate_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count shingles within each chunk of texts to avoid shuffling template shingles once per text."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        shingle_sets = unpack_shingle_sets(batch["shingles"])
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        for rows in iter_row_chunks(sizes_to_offsets(sizes), _SHINGLE_BATCH_SIZE):
            shingles, first_indices, doc_counts = np.unique(
                np.concatenate(shingle_sets[rows]),
                return_index=True,
                return_counts=True,
            )
            first_nodes = np.repeat(nodes[rows], sizes[rows])[first_indices]
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "node": first_nodes,
                    "holders": doc_counts,
                }
            )


def classify_by_overlap(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Return each node's fraction of private shingles (``private_share``) and its ``stranger`` and ``loner`` flags.

    ``candidates_df`` must be a materialized table with one row per ``node`` and a ``shingles`` column.
    """
    private_counts_df = (
        candidates_df.select("node", "shingles")
        .mapInArrow(_preaggregate_shingles, "shingle long, node long, holders long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    counts_df = candidates_df.selectExpr(
        "node", "octet_length(shingles) div 8 AS size"
    ).join(private_counts_df, "node", "left")
    n_shingles = col("size")
    n_private = coalesce("count", lit(0))
    return counts_df.select(
        "node",
        (n_private / n_shingles).alias("private_share"),
        ((n_shingles - n_private) / (n_shingles + n_private) < threshold).alias(
            "stranger"
        ),
        ((n_shingles - n_private) / n_shingles < threshold).alias("loner"),
    )
