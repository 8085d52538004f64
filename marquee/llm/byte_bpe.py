"""Byte-level BPE tokenisation using ``tiktoken`` and a local rank file, exposed as shuffle-free column functions."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from marquee.llm.batches import WorkerCachedModel, build_list_column

# The pre-tokenisation pattern that the rank files were built for. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match always ends after a run of letters, after a run of digits, or before a run of whitespace.
# Only the whitespace rule uses lookahead, so splitting at these boundaries changes no match on either side.
_SAFE_SPLIT_PATTERN = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while len(text) - start > segment_chars and (
        boundary := _SAFE_SPLIT_PATTERN.search(text, start + segment_chars - 1)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _BpeCodec:
    def __init__(self, ranks: dict[bytes, int], segment_chars: int):
        self._ranks = ranks
        self._segment_chars = segment_chars
        self._split = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_segment(self, segment: str) -> list[np.ndarray]:
        if len(segment) <= 2 * self._segment_chars:
            return [self._split.encode_to_numpy(segment, disallowed_special=())]
        # A very long run of one character class would overflow the stack of tiktoken's backtracking regex engine.
        matches = regex.findall(SPLIT_PATTERN, segment)
        return [
            self._unsplit.encode_to_numpy(match, disallowed_special=())
            for match in matches
        ]

    def encode(self, text: str) -> np.ndarray:
        segments = split_at_safe_boundaries(text, self._segment_chars)
        return np.concatenate(
            [
                token_ids
                for segment in segments
                for token_ids in self._encode_segment(segment)
            ]
        )

    def decode(self, token_ids: np.ndarray) -> bytes | None:
        try:
            return self._split.decode_bytes(token_ids.tolist())
        except (KeyError, OverflowError):
            return None


class ByteBpe:
    """A byte-level BPE tokeniser. The rank file is read on the driver, so executors do not need a copy.

    Long texts are encoded in segments of about ``segment_chars`` characters, which does not affect the token ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, segment_chars: int = 1 << 15
    ):
        self._coder = WorkerCachedModel(
            spark, _BpeCodec, read_ranks(rank_file), segment_chars
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids. Null or empty text produces an empty array.

        Special-token strings are encoded as ordinary text. Malformed UTF-8 is replaced with U+FFFD.
        """
        cached_codec = self._coder

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            codec = cached_codec.get()
            return build_list_column(
                [codec.encode(text.as_py() or "") for text in texts], np.int32
            )

        return bpe_encode(make_valid_utf8(text.cast("string")))

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to raw bytes, which may start or end in the middle of a character.

        The result is null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        cached_codec = self._coder

        @arrow_udf("binary")
        def bpe_decode(id_arrays: pa.Array) -> pa.Array:
            codec = cached_codec.get()
            rows = (row.values for row in id_arrays)
            decoded = [
                None if ids is None or ids.null_count else codec.decode(ids.to_numpy())
                for ids in rows
            ]
            return pa.array(decoded, pa.binary())

        return bpe_decode(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one UDF, for audits. Return a struct of ``ids`` (little-endian 32-bit integers) and the
        ``decoded`` bytes. Chaining ``encode`` and ``decode`` would make Spark re-encode for each use of the ids.
        """
        cached_codec = self._coder

        @arrow_udf("ids binary, decoded binary")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            codec = cached_codec.get()
            rows = [
                codec.encode(text.as_py() or "").astype("<u4", copy=False)
                for text in texts
            ]
            columns = [
                pa.array(map(convert, rows), pa.binary())
                for convert in (np.ndarray.tobytes, codec.decode)
            ]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return bpe_round_trip(make_valid_utf8(text.cast("string")))
