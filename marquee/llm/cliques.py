"""Find cliques of near-duplicate texts, in which every pair is provably linked, without pairwise comparisons.

Take any set of c shingles as a *centre*. If two texts are missing m1 and m2 of them and have e1 and e2 extra shingles,
their intersection is at least c - m1 - m2 and their union at most c + e1 + e2. That ratio lies between the two texts'
individual bounds (c - 2m) / (c + 2e), so all texts whose bound meets the threshold are linked to each other. The proof
uses each text's full shingle set and holds for any centre; a poor centre only makes the clique smaller.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, pmod, xxhash64

from marquee.llm.frames import allow_skew_join
from marquee.llm.minhash import unpack_shingle_sets
from marquee.operators.skew import broadcast_if_small
from marquee.store.scratch import ScratchSpace


def assured_similarity(shingles: np.ndarray, centre: np.ndarray) -> float:
    """Return a lower bound on the Jaccard similarity to any set whose bound for ``centre`` is at least as high."""
    num_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    num_missing = len(centre) - num_shared
    num_extra = len(shingles) - num_shared
    return (len(centre) - 2 * num_missing) / (len(centre) + 2 * num_extra)


def _compute_majority_shingles(voters: pa.Table) -> pa.Table:
    """Compute the centre by majority vote on shingles. It is closer to each voter than they are to each other."""
    shingles, counts = np.unique(
        np.concatenate(unpack_shingle_sets(voters["shingles"])), return_counts=True
    )
    return pa.table(
        {
            "anchor": voters["anchor"][:1],
            "centre": [shingles[2 * counts > len(voters)].tobytes()],
        }
    )


def _is_close(shingles: Column, centre: Column, threshold: float) -> Column:
    @arrow_udf("boolean")
    def close_to_centre(shingle_sets: pa.Array, centres: pa.Array) -> pa.Array:
        lower_bounds = map(
            assured_similarity,
            unpack_shingle_sets(shingle_sets),
            unpack_shingle_sets(centres),
        )
        return pa.array(np.fromiter(lower_bounds, float) >= threshold)

    return close_to_centre(shingles, centre)


def find_verified_cliques(
    texts: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node``, ``clique`` and ``links`` for each clique member.

    ``clique`` is the smallest node id in the clique, and ``links`` is the total ``copies`` of its other members.

    ``texts`` must be materialised, with one row per ``node``: its ``copies``, its ``shingles``, and the ``anchor`` and
    number of ``blocks`` of the neighbourhood whose centre it is tested against. Each centre is computed from a sample
    of about one block.
    """
    is_sampled = (pmod(xxhash64("node"), ceil("blocks")) == 0) | (
        col("node") == col("anchor")
    )
    voters = texts.filter(is_sampled).select("anchor", "shingles").groupBy("anchor")
    centres = scratch.keep(
        voters.applyInArrow(_compute_majority_shingles, "anchor long, centre binary")
    )
    candidates = texts.join(broadcast_if_small(centres), "anchor")
    verified = candidates.filter(_is_close(col("shingles"), col("centre"), threshold))
    members = scratch.keep(verified.select("anchor", "node", "copies"))
    totals = members.groupBy("anchor").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    link_count = col("total") - col("copies")
    return scratch.keep(
        members.join(allow_skew_join(totals), "anchor").select(
            "node", "clique", link_count.alias("links")
        )
    )
