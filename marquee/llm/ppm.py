"""Code lengths under prediction by partial matching (PPM), with escape method C and full exclusion.

See Moffat, "Implementing the PPM data compression scheme" (1990). An n-gram is a byte and its preceding bytes, packed
into one integer after a leading sentinel bit. ``ngram >> 8`` therefore gives its context, its parent in the tree.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

MAX_ORDER = 6
# Code lengths are summed in fixed point with this unit (in bits), so totals do not depend on batch boundaries.
_BIT_FRACTION = 2.0**-26
_ROOT = 1
_WINDOW_BYTES = 1 << 21


def _suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the first (oldest) byte from each n-gram."""
    return _suffix(
        ngrams, np.searchsorted(1 << 8 * np.arange(2, MAX_ORDER + 2), ngrams, "right")
    )


def _quantise_code_length(probability: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probability) / _BIT_FRACTION).astype(np.int64)


def iter_ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's start in ``data`` and the longest n-gram ending at each byte, within text boundaries."""
    for start in range(0, len(data), _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, len(data))
        padded = np.concatenate(
            [np.zeros(max(7 - start, 0), np.uint8), data[max(start - 7, 0) : end]]
        )
        ngrams = _suffix(
            np.ndarray(end - start, ">i8", padded, strides=(1,)), order + 1
        )
        for length in range(1, order + 1):
            positions = offsets[:-1] + length - 1
            positions = (
                positions[
                    (positions < offsets[1:]) & (positions >= start) & (positions < end)
                ]
                - start
            )
            ngrams[positions] = _suffix(ngrams[positions], length)
        yield start, ngrams


class ContextTree:
    """Static PPM model for one language, storing the code length of each observed byte and of the escape per context."""

    def __init__(self, longest_ngrams: np.ndarray, occurrences: np.ndarray, order: int):
        self._order = order
        min_length_masks = {
            length: longest_ngrams >= 1 << 8 * length for length in range(1, order + 2)
        }
        suffixes = np.concatenate(
            [
                _suffix(longest_ngrams[mask], length)
                for length, mask in min_length_masks.items()
            ]
        )
        ngrams, ngram_indices = np.unique(suffixes, return_inverse=True)
        counts = np.bincount(
            ngram_indices,
            np.concatenate([occurrences[mask] for mask in min_length_masks.values()]),
        )
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_indices)
        totals = np.bincount(context_indices, counts) + n_distinct

        # An escape excludes the bytes seen in its context, so the next shorter context is renormalised over the rest.
        has_context = ngrams >> 8 != _ROOT
        excluded_counts = np.bincount(
            context_indices[has_context],
            counts[np.searchsorted(ngrams, _drop_oldest_byte(ngrams[has_context]))],
        )[1:]
        backoff_totals = totals[
            np.searchsorted(contexts, _drop_oldest_byte(contexts[1:]))
        ]
        # Escaping the root falls back to a uniform distribution over unseen bytes.
        exclusion_factors = np.concatenate(
            [
                [1 / max(256 - n_distinct[0], 1)],
                backoff_totals / (backoff_totals - excluded_counts),
            ]
        )

        self._grams = pd.Index(ngrams)
        self._byte_cost = _quantise_code_length(counts / totals[context_indices])
        self._contexts = pd.Index(contexts)
        self._escape_cost = _quantise_code_length(
            n_distinct / totals * exclusion_factors
        )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, including escapes to the longest context it was seen in."""
        costs = np.zeros(len(ngrams), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for length in range(self._order + 1, 0, -1):
            positions = np.flatnonzero(is_pending & (ngrams >= 1 << 8 * length))
            suffixes = _suffix(ngrams[positions], length)
            ngram_indices = self._grams.get_indexer(suffixes)
            is_seen = ngram_indices >= 0
            costs[positions[is_seen]] += self._byte_cost[ngram_indices[is_seen]]
            is_pending[positions[is_seen]] = False
            context_indices = self._contexts.get_indexer(suffixes[~is_seen] >> 8)
            costs[positions[~is_seen]] += np.where(
                context_indices >= 0, self._escape_cost[context_indices], 0
            )
        return costs


def code_lengths(
    trees: Sequence[ContextTree], data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return total code lengths in bits, with one row per text and one column per tree."""
    totals = np.zeros((len(offsets) - 1, len(trees)), np.int64)
    for start, ngrams in iter_ngram_windows(data, offsets, order):
        ngram_indices, unique_ngrams = pd.factorize(ngrams, size_hint=len(ngrams) // 16)
        bounds = np.clip(offsets - start, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(bounds))
        for tree_index, tree in enumerate(trees):
            totals[text_indices, tree_index] += np.add.reduceat(
                tree.costs(unique_ngrams)[ngram_indices], bounds[text_indices]
            )
    return totals * _BIT_FRACTION
