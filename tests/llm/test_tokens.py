"""Test token files and byte-level BPE against ``tokenizers`` and ``tiktoken`` applied to whole texts."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from marquee.llm import queries, tokenizing, vbyte
from marquee.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokenizing import WordwiseTokenizer, token_count, get_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    records,
    with_colliding_columns,
)
from tests.rows import to_multiset

# Fragments that exercise error-prone token boundaries.
TEXT_FRAGMENTS = [
    *"   \n\r\tas'1.,_\x00\x1c\x85\xa0\u2003\u3000é\u0301あ٣😀",
    "re",
    "ll",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(count)
    ]


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = queries.TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    ranks = read_ranks(get_vocabulary_path(queries.RANK_FILE))
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_PORTION_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 1000)
    tokenizer = WordwiseTokenizer(get_vocabulary_path(name).read_text(encoding="utf-8"))
    for texts in (
        [None, ""],
        [
            *generate_edge_case_texts(5000),
            *EDGE_CASE_TEXTS,
            prose(random.Random(1), 2000),
        ],
    ):
        batches = tokenizer.encode(pa.array(texts, pa.string()))
        actual = [
            text_ids.tolist()
            for _, ids, offsets in batches
            for text_ids in np.split(ids, offsets[1:-1])
        ]
        assert actual == reference_token_ids(texts, name)


@pytest.mark.parametrize("slots", [1, 64])
def test_word_slot_collisions_preserve_token_ids(monkeypatch, slots):
    monkeypatch.setattr(tokenizing, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_WORD_SLOTS", slots)
    tokenizer = WordwiseTokenizer(
        get_vocabulary_path(queries.TOKENIZER).read_text(encoding="utf-8")
    )
    texts = [
        *generate_edge_case_texts(2000),
        *EDGE_CASE_TEXTS,
        *["again"] * 300,
        prose(random.Random(2), 2000),
    ]
    batches = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        text_ids.tolist()
        for _, ids, offsets in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


def test_vbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = vbyte.encode(
        np.array([1, 256, 65536, 2**32 - 1, 255]), np.array([5, 0])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b""]
    assert data.to_pylist() == [
        bytes.fromhex("01 0001 000001 ffffffff ff 00 00 00"),
        b"",
    ]
    with pytest.raises(ValueError, match="disagree"):
        vbyte.decode(control, pa.array([b"cut short", b""]), np.array([5, 0]))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_vbyte_round_trips_batches_and_single_rows(rows):
    values = np.array(sum(rows, []), np.uint32)
    sizes = np.array([len(row) for row in rows])
    control, data = vbyte.encode(values, sizes)
    assert vbyte.decode(control, data, sizes).tolist() == values.tolist()
    assert vbyte.decode(control[-1:], data[-1:], sizes[-1:]).tolist() == rows[-1]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(200),
        prose(random.Random(3), 120_000),
    ]
    rows = [
        (None, "no id"),
        *[(-9, "again")] * 3,
        *((i * 2**40, text) for i, text in enumerate(texts)),
    ]
    input_df = with_colliding_columns(make_documents_df(spark, reversed(rows)))
    tokenizer_path = get_vocabulary_path(queries.TOKENIZER)
    write_token_files(
        input_df, str(tmp_path), tokenizer_path, end_id, ids_per_file=20_000
    )

    ids = [
        [*text_ids, end_id]
        for text_ids in reference_token_ids([text for _, text in rows])
    ]
    expected = list(
        zip(
            [row[0] for row in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    stored_rows = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    assert [tuple(row.values()) for row in stored_rows] == expected
    doc_ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(doc_ids_per_file) > 1 and sum(doc_ids_per_file, []) == [
        doc_id for doc_id, _ in rows
    ]
    counts = Counter(token for text_ids in ids for token in text_ids)
    ranked_tokens = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(counts, key=lambda token: (-counts[token], token))


def test_splitting_at_every_safe_boundary_preserves_token_ids(spark, encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(3000),
        "a" * 50 + " " * 50 + "!" * 50 + "'s",
    ]
    bpe = ByteBpe(spark, get_vocabulary_path(queries.RANK_FILE), segment_chars=2)
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "text", bpe.encode(col("text")).alias("ids")
    )
    for row in records(encoded_df.withColumn("decoded", bpe.decode(col("ids")))):
        assert row["ids"] == encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_long_texts_and_long_character_runs_round_trip(spark, encoding):
    long_text = prose(random.Random(4), 200_000, "bb")
    round_trip_col = ByteBpe(spark, get_vocabulary_path(queries.RANK_FILE)).round_trip(
        col("text")
    )
    docs_df = make_documents_df(
        spark, enumerate([long_text, " " * 1_100_000 + "x", "ab" * 100_000])
    )
    results = {
        row["text"]: row["trip"]
        for row in records(docs_df.select("text", round_trip_col.alias("trip")))
    }
    assert all(result["decoded"] == text.encode() for text, result in results.items())
    assert results[long_text]["ids"] == little_endian(
        encoding.encode_ordinary(long_text)
    )


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    lead_byte_id = encoding.encode_single_token(b"\xf0")
    ids_df = spark.createDataFrame(
        pa.table(
            {
                "at": range(6),
                "ids": [[lead_byte_id], [], None, [1, None], [10**6], [-1]],
            }
        )
    )
    decoded_df = ids_df.select(
        "at", ByteBpe(spark, get_vocabulary_path(queries.RANK_FILE)).decode(col("ids"))
    )
    assert dict(to_multiset(decoded_df).keys()) == {
        0: b"\xf0",
        1: b"",
        2: None,
        3: None,
        4: None,
        5: None,
    }


def test_malformed_utf8_is_encoded_as_the_replacement_character(spark, encoding):
    # The malformed input is synthetic.
    text_col = lit(b"a\xffb").cast("string")
    ids = ByteBpe(spark, get_vocabulary_path(queries.RANK_FILE)).encode(text_col)
    actual = (
        spark.range(1)
        .select(
            ids, token_count(spark, get_vocabulary_path(queries.TOKENIZER), text_col)
        )
        .first()
    )
    assert tuple(actual) == (
        encoding.encode_ordinary("a\ufffdb"),
        len(reference_token_ids(["a\ufffdb"])[0]),
    )


def test_sample_document_checksums_match_reference(spark, small_tables, encoding):
    sample = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    doc_ids = sample["doc_id"].to_pylist()
    texts = sample["text"].to_pylist()
    ids = [[*text_ids, queries.END_ID] for text_ids in reference_token_ids(texts)]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(little_endian, ids)),
    )
    assert to_multiset(queries.stored_token_ids(spark, small_tables)) == Counter(
        expected
    )
    assert to_multiset(queries.bpe_round_trip(spark, small_tables)) == Counter(
        (
            doc_id,
            len(ids),
            hashlib.sha256(little_endian(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, map(encoding.encode_ordinary, texts)
        )
    )
