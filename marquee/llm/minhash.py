"""Word n-grams and their MinHash bands, as column functions."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from marquee.llm.batches import build_list_column

# The low bits of a band key say which band it is, and a set of bands fits in one signed 64-bit mask.
BAND_NUMBER_MASK = 63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words. A shorter text has one shingle, made of all its words."""
    words = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    hashes = np.zeros(max(len(words) - size + 1, 1), np.uint64)
    for place in range(min(size, len(words))):
        hashes = _mix_hashes(hashes + words[place : place + len(hashes)])
    return hashes


@dataclass(frozen=True)
class Banding:
    """A signature of ``bands`` times ``rows`` MinHashes. Texts that agree in all rows of some band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """The most selective banding within ``max_hashes`` that finds a pair at ``threshold`` with this probability."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, BAND_NUMBER_MASK) + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """How likely two texts of this similarity are to become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = [xxh3_64_intdigest(b"", seed) for seed in range(self.bands * self.rows)]
        return np.array(seeds, np.uint64).astype(np.uint32) | 1

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band of a text with these shingles."""
        least = np.full(self.bands * self.rows, np.iinfo(np.uint32).max, np.uint32)
        odd = hashes.astype(np.uint32) | 1
        for start in range(0, len(odd), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(least, permuted.min(axis=0), out=least)
        keys = np.zeros(self.bands, np.uint64)
        for row in least.reshape(self.rows, self.bands):
            keys = _mix_hashes(keys + row)
        return keys.view(np.int64) & ~BAND_NUMBER_MASK | np.arange(self.bands)


def _iter_shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    return (
        hash_shingles(text.as_py() or b"", size)
        for text in texts.cast(pa.large_binary())
    )


def compute_sketch(text: Column, shingle_words: int, banding: Banding) -> Column:
    """The ``size`` of a text in shingles, repeats included, and its band ``keys``."""

    @arrow_udf("size long, keys array<long>")
    def band_keys(texts: pa.Array) -> pa.Array:
        sizes, keys = zip(
            *(
                (len(each), banding.keys(each))
                for each in _iter_shingle_hashes(texts, shingle_words)
            ),
            strict=True,
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), build_list_column(keys, np.int64)], ["size", "keys"]
        )

    return band_keys(text)


def shingle_set(text: Column, shingle_words: int) -> Column:
    """All distinct shingles of a text, eight bytes each."""

    @arrow_udf("binary")
    def distinct_shingles(texts: pa.Array) -> pa.Array:
        ordered = map(np.sort, _iter_shingle_hashes(texts, shingle_words))
        return pa.array(
            [
                hashes[np.append(True, np.diff(hashes) != 0)].tobytes()
                for hashes in ordered
            ],
            pa.binary(),
        )

    return distinct_shingles(text)


def unpack_shingle_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The values of ``shingle_set`` as arrays of hashes, inside a task."""
    return [np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in column]
