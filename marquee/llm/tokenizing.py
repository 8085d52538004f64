"""Tokenization using the ``tokenizers`` library, with a per-word cache of token ids."""

import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_64_intdigest

from marquee.llm.batches import (
    WorkerCachedModel,
    build_binary_column,
    flatten_bytes,
    sizes_to_offsets,
    iter_row_chunks,
)

_PORTION_BYTES = 1 << 20
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_TEXT = 64
# A worker clears its word cache when it exceeds either limit.
_REMEMBERED_WORDS = 900_000
_REMEMBERED_BYTES = 48 << 20
_WORD_SLOTS = 1 << 22
_ID_BYTES = 4

_BYTES = np.arange(256)
# Whether a byte can only start a non-whitespace character. Unicode spaces start with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether this is a plain, lossless byte-level BPE whose tokens never cross pre-tokenizer boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _is_word_start(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Check each position for a space followed by a visible character, where the pre-tokenizer always splits."""
    return (data.take(at) == ord(" ")) & _IS_VISIBLE_LEAD_BYTE.take(
        data.take(at + 1, mode="clip")
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed pre-tokenizer splits: at text boundaries, before words, and between letters and symbols."""
    is_boundary = np.append(data < ord("A"), True)
    positions = np.flatnonzero(is_boundary[:-1])
    is_boundary[positions] = _is_word_start(data, positions) | _IS_ASCII_LETTER.take(
        data.take(positions - 1)
    )
    # Reset the last byte of each text, because its lookahead read the first byte of the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _ByteStringBuffer:
    """A list of byte strings that can grow in place, unlike an Arrow array. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data.extend(data)

    def take(self, indices: np.ndarray) -> pa.Array:
        return build_binary_column(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int32)
        ).take(indices)


class WordwiseTokenizer:
    """A caching tokenizer that matches ``tokenizers`` exactly. Encodes texts whole if tokens may span words."""

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, flattened token ids and per-text offsets. Null texts are treated as empty."""
        data, offsets = flatten_bytes(texts)
        encode = self._encode_by_word if self._by_word else self._encode_whole
        for rows in iter_row_chunks(offsets, _PORTION_BYTES):
            bounds = offsets[rows.start : rows.stop + 1]
            yield rows, *encode(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            # Arrow's allocator would otherwise retain freed buffers that are too small to reuse.
            pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        # Every hash slot initially points to cache entry 0, the empty word with no token ids.
        self._words, self._word_ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._word_in_slot = np.zeros(_WORD_SLOTS, np.int32)

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = build_binary_column(data, offsets).cast(pa.string())
        ids = [np.empty(0, np.int32)]
        sizes = []
        for rows in iter_row_chunks(offsets, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            sizes.extend(map(len, encodings))
        return np.concatenate(ids), sizes_to_offsets(sizes)

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES
        ):
            self._forget()
        boundaries = _find_word_boundaries(data, offsets)
        words = build_binary_column(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._recall_or_learn(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES,
        )

    def _recall_or_learn(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words by hash slot, encoding and caching any cache misses."""
        slots = (
            np.fromiter(
                map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
            )
            % _WORD_SLOTS
        )
        cache_indices = self._word_in_slot[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        )
        uncached_words = words.take(miss_indices)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(uncached_words))
        self._word_ids.extend(self._ids_of_words(uncached_words))
        self._words.extend(uncached_words)
        self._word_in_slot[slots[miss_indices]] = cache_indices[miss_indices]
        return self._word_ids.take(cache_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, joining those the pre-tokenizer would split anyway, then regroup ids by token byte length."""
        data, offsets = flatten_bytes(words)
        joins_previous = _is_word_start(data, offsets[:-1]) & (np.diff(offsets) > 1)
        joins_previous[::_WORDS_PER_TEXT] = False
        ids, _ = self._encode_whole(data, offsets[np.append(~joins_previous, True)])
        return build_binary_column(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * _ID_BYTES,
        )


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | Path
) -> WorkerCachedModel:
    """Broadcast a ``WordwiseTokenizer``. The file is read on the driver, so executors do not need a copy."""
    return WorkerCachedModel(
        spark, WordwiseTokenizer, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def token_count(
    spark: SparkSession, tokenizer_file: str | Path, text: Column
) -> Column:
    """Count a full text's tokens without adding special tokens. Null gives 0; malformed UTF-8 becomes U+FFFD."""
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(offsets) for _, _, offsets in tokenizer.get().encode(texts)]
            )
        )

    return count_tokens(make_valid_utf8(text))


def ids_to_bytes(ids: Column) -> Column:
    """Serialize an array of token ids as little-endian unsigned 32-bit integers for hashing."""

    @arrow_udf("binary")
    def pack_little_endian(arrays: pa.Array) -> pa.Array:
        sizes = arrays.value_lengths().fill_null(0).to_numpy()
        return build_binary_column(
            arrays.flatten().to_numpy().astype("<i4", copy=False),
            sizes_to_offsets(sizes) * _ID_BYTES,
        )

    return pack_little_endian(ids)
