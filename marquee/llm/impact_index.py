"""An impact-ordered index over one shard of integer vectors, with score-at-a-time query evaluation.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (SIGIR 2006). Components are quantised to a
few signed *impacts*, and a *segment* lists the rows with a given impact in a given dimension. A row's *residual* is the
part of its vector not yet added to its accumulator. By the Cauchy-Schwarz inequality, it can change the score by at
most its norm times the query norm. These bounds make early termination safe.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np

_IMPACT_LEVELS = 24
# A search terminates early once at most this many candidate rows remain per requested result.
_RESCORED_PER_RESULT = 32
# Tolerance for floating-point rounding in the score bounds.
_EPSILON = 1e-9


class ImpactIndex:
    """A shard's posting segments in descending impact order, plus its original vectors for exact rescoring."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        residual = vectors.astype(np.float64)
        self._longest = np.linalg.norm(residual, axis=1).max()
        self._step = max(np.abs(residual).max() / _IMPACT_LEVELS, 1.0)
        impacts = np.rint(residual / self._step).astype(np.int32)

        rows, dimensions = np.nonzero(impacts)
        signed_impacts = impacts[rows, dimensions]
        order = np.lexsort((dimensions, signed_impacts, -np.abs(signed_impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        signed_impacts = signed_impacts[order]
        starts = np.flatnonzero(
            np.diff(signed_impacts, prepend=0) | np.diff(dimensions, prepend=0)
        )
        segments = zip(
            signed_impacts[starts].tolist(),
            dimensions[starts].tolist(),
            np.split(rows, starts)[1:],
            strict=True,
        )

        self._levels = []
        for impact, level in groupby(segments, lambda segment: abs(segment[0])):
            residual -= np.where(np.abs(impacts) == impact, impacts * self._step, 0)
            self._levels.append(
                (
                    list(level),
                    np.linalg.norm(residual, axis=1) + _EPSILON * self._longest,
                )
            )
        self._levels = self._levels or [([], np.zeros(len(vectors)))]

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and candidate rows, which are guaranteed to include its top ``k`` and all ties."""
        query_norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        fits_int32 = (
            query_norms.max() * np.sqrt(queries.shape[1]) * _IMPACT_LEVELS < 2**31
        )
        weights = np.ascontiguousarray(
            queries.T, np.int32 if fits_int32 else np.float64
        )
        accumulators = np.zeros((len(self._vectors), len(queries)), weights.dtype)
        active = np.arange(len(queries))
        k = min(k, len(self._vectors))

        for levels_processed, (segments, residual_norms) in enumerate(self._levels, 1):
            for impact, dimension, rows in segments:
                accumulators[rows] += impact * weights[dimension]
            is_last = levels_processed == len(self._levels)
            # Skip the termination check while the median residual is large: the bounds are too loose to prune.
            if not is_last and np.median(residual_norms) > self._longest / 4:
                continue
            estimates = accumulators.T * self._step
            error_bounds = np.outer(query_norms[active], residual_norms)
            kth_lower_bound = np.partition(estimates - error_bounds, -k, axis=1)[:, -k]
            is_candidate = estimates + error_bounds >= kth_lower_bound[:, None]
            is_done = is_last | (is_candidate.sum(axis=1) <= k * _RESCORED_PER_RESULT)
            yield from zip(
                active[is_done], map(np.flatnonzero, is_candidate[is_done]), strict=True
            )
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, 1)
            weights = weights.compress(~is_done, 1)
            if not len(active):
                return

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, its top ``k`` rows and their exact scores. Ties are broken by lowest row index."""
        for query_index, rows in self.possible_members(queries, k):
            fits_int64 = (
                np.linalg.norm(queries[query_index].astype(np.float64)) * self._longest
                < 2.0**62
            )
            scores = np.matmul(
                self._vectors[rows],
                queries[query_index],
                dtype=np.int64 if fits_int64 else object,
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield query_index, rows[top_k], scores[top_k]
