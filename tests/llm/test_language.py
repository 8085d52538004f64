"""Test language identification against a byte-by-byte reference PPM coder and on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from marquee.llm import ppm, queries
from marquee.llm.batches import flatten_bytes
from marquee.llm.language import (
    compute_code_lengths,
    identify_language,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    colliding_columns_preserved,
    prose,
    records,
    with_colliding_columns,
)
from tests.rows import to_multiset

TRAINING_ROWS = [
    (i, prose(random.Random(i), 80, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 20)
]


def reference_code_length(
    training_texts: list[str], text: str | None, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(order, i) + 1):
                counts_by_context[data[i - length : i]][byte] += 1
    data, bits = (text or "").encode(), 0.0
    for i, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            if byte_counts := counts_by_context.get(data[i - length : i]):
                total = sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
                if byte in byte_counts:
                    break
                excluded.update(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, None, "aa"),
        (None, "", "dd"),
        (None, "zzz zzz", None),
        TRAINING_ROWS[0],
    ]
    return train_language_model(
        with_colliding_columns(make_documents_df(spark, TRAINING_ROWS + ignored_rows))
    )


def test_code_lengths_match_reference_coder(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_ROWS[1][1],
        prose(random.Random(-1), 30) + prose(random.Random(-2), 30, "cc"),
    ]
    lengths_df = make_documents_df(spark, enumerate(texts)).select(
        "text", compute_code_lengths(spark, model, col("text")).alias("bits")
    )
    assert list(model.counts) == list(SYLLABLES)
    for row in records(lengths_df):
        corpora = (
            [text for _, text, label in TRAINING_ROWS if label == lang]
            for lang in SYLLABLES
        )
        assert row["bits"] == pytest.approx(
            [reference_code_length(texts, row["text"], 4) for texts in corpora],
            abs=1e-4,
        )


@pytest.mark.parametrize("order", [0, 1, ppm.MAX_ORDER])
def test_code_lengths_are_independent_of_windowing_and_adjacent_texts(
    monkeypatch, order
):
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 5)
    training_texts = ["abracadabra", "a", "cadabra abra"]
    texts = ["", "abracadabra!", "b", None, "barbara's car", ""]
    ngrams = np.concatenate(
        [
            window
            for _, window in ppm.iter_ngram_windows(
                *flatten_bytes(pa.array(training_texts)), order
            )
        ]
    )
    tree = ppm.ContextTree(*np.unique(ngrams, return_counts=True), order)
    actual = ppm.code_lengths([tree], *flatten_bytes(pa.array(texts)), order)[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts], abs=1e-5
    )
    continuations = pa.array(
        [b"abra", *(b"abra" + bytes([byte]) for byte in range(256))]
    )
    bits = ppm.code_lengths([tree], *flatten_bytes(continuations), order)[:, 0]
    assert (2 ** (bits[0] - bits[1:])).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(5)
    expected = {
        prose(rng, 20, "bb"): ("bb", True),
        prose(rng, 100_000, "aa") + prose(rng, 300_000, "cc"): ("cc", True),
        None: ("und", False),
        "": ("und", False),
        "12 + 34 😀": ("und", False),
    }
    docs_df = make_documents_df(
        spark, [(7, text, "aa") for text in [*expected, "", "совсем другой язык"]]
    )
    predictions = records(
        identify_language(
            with_colliding_columns(docs_df).withColumn("Score", lit("old")), model
        )
    )
    assert (
        len(predictions) == 7
        and colliding_columns_preserved(predictions)
        and "Score" not in predictions[0]
    )
    for row in predictions:
        assert (row["lang_pred"], row["accepted"]) == expected.get(
            row["text"], (row["lang_pred"], False)
        )
        assert 0 <= row["score"] <= 1 and (row["score"] == 0) == (
            row["lang_pred"] == "und"
        )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = identify_language(docs_df, train_language_model(docs_df))
    assert to_multiset(predictions_df, "lang_pred", "score", "accepted") == {
        ("yy", 0.5, False): 2
    }


def test_empty_model_predicts_undetermined_and_accepts_texts_with_letters(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, []), empty_model).isEmpty()
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "text"), (2, "1")]), empty_model
    )
    assert set(
        to_multiset(predictions_df, "doc_id", "lang_pred", "score", "accepted")
    ) == {(1, "und", 0, True), (2, "und", 0, False)}


def test_training_enforces_sample_size_and_language_limits(spark):
    small_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS), sample_bytes=3000
    )
    assert all(
        0 < occurrences.sum() <= 3000 for _, occurrences in small_model.counts.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(make_documents_df(spark, TRAINING_ROWS), max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark, larger_tables):
    labels_df = queries.read_table(spark, larger_tables, "documents").select(
        "doc_id", "lang"
    )
    predictions = records(
        queries.predicted_languages(spark, larger_tables).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row["lang"] == row["lang_pred"] for row in predictions if row["held_out"]]
        )
        > 0.99
    )
