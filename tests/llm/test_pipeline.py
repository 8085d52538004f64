"""Test the corpus pipeline with synthetic rows targeting each stage."""

import random
from collections import Counter

import corpus_pipeline
from marquee.store.scratch import keep
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    colliding_columns_preserved,
    prose,
    records,
    with_colliding_columns,
)
from tests.rows import to_multiset, write_parquet_file


def test_each_stage_drops_only_its_target_rows(spark):
    rng = random.Random(12)
    clean = [
        (i, prose(rng, 200, lang), lang, f"s{i % 5}")
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean += [
        (200, prose(rng, 30_000), "aa", "s0"),
        (201, prose(rng, 90), None, None),
        (None, prose(rng, 90), "aa"),
    ]
    low_quality = [
        (300, text, "aa")
        for text in [*EDGE_CASE_TEXTS, prose(rng, 100).replace(" ", "### ")]
    ]
    unknown_language = [
        (
            400,
            prose(rng, 100).translate({code: code + 975 for code in range(97, 123)}),
            None,
        )
    ]
    duplicates = [
        clean[0],
        (500, *clean[1][1:]),
        (501, clean[2][1] + " ta ki", "aa"),
        (502, clean[2][1] + " mo", "aa"),
    ]

    docs_df = input_df = with_colliding_columns(
        make_documents_df(spark, clean + low_quality + unknown_language + duplicates)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filter_stages,
        [clean + unknown_language + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        docs_df = keep(stage(spark, docs_df, ""))
        assert to_multiset(docs_df, "doc_id", "text") == Counter(
            row[:2] for row in expected_rows
        )
        assert docs_df.dtypes == input_df.dtypes and colliding_columns_preserved(
            records(docs_df)
        )
    assert to_multiset(
        pack(spark, docs_df, "").filter("token_start = 0"), "doc_id"
    ) == Counter(row[:1] for row in clean)


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
