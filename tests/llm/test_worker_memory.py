"""Tests that a Python worker's per-batch memory usage does not grow with word cache size or partition size."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, rpad

from marquee.llm import queries
from marquee.llm.packing import pack_documents
from marquee.llm.tokenizing import WordwiseTokenizer, get_vocabulary_path
from marquee.session import using_settings
from tests.llm.samples import records

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Defined at module level because a memory pool must outlive every buffer allocated from it.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_encoding_short_text_uses_bounded_memory_with_large_word_cache():
    tokenizer = WordwiseTokenizer(
        get_vocabulary_path(queries.TOKENIZER).read_text(encoding="utf-8")
    )
    list(tokenizer.encode(pa.array([f" {number}" for number in range(200_000)])))
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        list(tokenizer.encode(pa.array(["only 5 or 6 more words"])))
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < TRACKING_MEMORY_POOL.max_memory() < 100_000


@pytest.mark.parametrize(
    ("setting", "limit"), [("64MB", 2 << 20), ("256KB", 256 << 10)]
)
def test_packing_limits_arrow_batch_size_when_counting_tokens(spark, setting, limit):
    @arrow_udf("long")
    def count_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([sum(map(len, texts.to_pylist()))] * len(texts))

    n_texts, text_bytes = 1000, 10_000
    batch_bytes = count_batch_bytes(rpad(col("doc_id").cast("string"), text_bytes, "x"))
    docs_df = spark.range(n_texts, numPartitions=1).toDF("doc_id")
    docs_df = docs_df.withColumns(
        {"n_tokens": batch_bytes, "source": col("doc_id"), "cluster": col("doc_id")}
    )
    with using_settings(spark, {ARROW_BATCH_BYTES_KEY: setting}):
        packed_rows = records(pack_documents(docs_df, n_texts * text_bytes))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == setting
    assert sorted(row["doc_id"] for row in packed_rows) == list(range(n_texts))
    assert max(row["n_tokens"] for row in packed_rows) <= limit + text_bytes
