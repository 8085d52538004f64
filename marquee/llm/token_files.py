"""On-disk format for a tokenized corpus, in which the most frequent token ids take the fewest bytes.

A corpus is a folder of three tables. They are stored as Parquet so that Spark's commit protocol can write them to any
storage backend and make task retries safe.

``ranks``   ``rank``, ``token_id`` and ``count`` of every observed token, by descending frequency and then by id.
``tokens``  One file per ``part``, sorted by document id, with one row per document: its ``offset`` in the partition,
            ``n_tokens``, and its token ranks encoded as the ``control`` and ``data`` bytes of ``marquee.llm.vbyte``.
``parts``   The starting token offset of each partition. It is written last, and a corpus without it cannot be read.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    xxhash64,
)

from marquee.llm import vbyte
from marquee.llm.batches import (
    WorkerCachedModel,
    build_binary_column,
    flatten_bytes,
    sizes_to_offsets,
    iter_row_chunks,
    limit_arrow_batch_size,
)
from marquee.llm.tokenizing import broadcast_tokenizer
from marquee.operators.skew import broadcast_if_small
from marquee.store.folders import WRITE_OPTIONS
from marquee.store.scratch import ScratchSpace

_ENCODED_SCHEMA = "part int, offset long, n_tokens long, control binary, data binary"
_ID_BATCH_SIZE = 1 << 18


def _tokenize(
    tokenizer: WorkerCachedModel, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and pack its ids into ``plain``, using the smallest integer type that fits every id."""
    dtype = np.min_scalar_type(max(tokenizer.get().greatest_id, end_id))
    for batch in batches:
        for rows, ids, offsets in tokenizer.get().encode(batch["text"]):
            sizes = np.diff(offsets) + 1
            packed_ids = build_binary_column(
                np.insert(ids.astype(dtype), offsets[1:], end_id),
                sizes_to_offsets(sizes) * dtype.itemsize,
            )
            yield pa.record_batch(
                {"id": batch["id"][rows], "n_tokens": sizes, "plain": packed_ids}
            )


def _iter_token_id_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of tokenized documents, each with its flattened token ids."""
    for batch in batches:
        offsets = sizes_to_offsets(batch["n_tokens"].to_numpy())
        for rows in iter_row_chunks(offsets, _ID_BATCH_SIZE):
            id_bytes, _ = flatten_bytes(batch["plain"][rows])
            yield batch[rows], id_bytes.view(
                f"u{len(id_bytes) // (offsets[rows.stop] - offsets[rows.start])}"
            )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for _, ids in _iter_token_id_chunks(batches):
        chunk_counts = np.bincount(ids, minlength=len(counts))
        counts = chunk_counts + np.pad(counts, (0, len(chunk_counts) - len(counts)))
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {"token_id": seen_ids.astype(np.int32), "count": counts[seen_ids]}
    )


def _encode_partition(
    by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rank_by_id = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    token_offset = 0
    rank_by_id[by_rank] = np.arange(len(by_rank))
    for chunk, ids in _iter_token_id_chunks(batches):
        sizes = chunk["n_tokens"].to_numpy()
        control, data = vbyte.encode(rank_by_id.take(ids), sizes)
        index_columns = {
            "id": chunk["id"],
            "part": chunk["part"],
            "offset": token_offset + sizes_to_offsets(sizes)[:-1],
        }
        yield pa.record_batch(
            {**index_columns, "n_tokens": sizes, "control": control, "data": data}
        )
        token_offset += len(ids)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**WRITE_OPTIONS, compression="zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    """Collect token ids to the driver in rank order. The ``ranks`` table is bounded by the vocabulary size."""
    return (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
    )


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    ids_per_file: int = 1 << 24,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the corpus to a new ``folder`` in ascending id order.

    Texts are tokenized once, before any shuffle; only token ids are counted, sorted and encoded. A null or empty text
    produces only ``end_id``. Special token strings are treated as ordinary text, and malformed UTF-8 is replaced with
    U+FFFD. Null ids sort first. Rows with duplicate ids are all written, ordered by content hash. Other columns are
    not stored. Empty input produces an empty corpus.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(
        col(id_column).alias("id"),
        make_valid_utf8(col(text).cast("string")).alias("text"),
    )
    id_field = f"id {texts_df.schema['id'].dataType.simpleString()}"
    tokenize = partial(_tokenize, broadcast_tokenizer(spark, tokenizer_file), end_id)
    with ScratchSpace(spark) as scratch:
        with limit_arrow_batch_size(spark):
            tokenized_df = _write_and_reload(
                texts_df.mapInArrow(
                    tokenize, f"{id_field}, n_tokens long, plain binary"
                ),
                scratch.path(),
            )
        counts_df = tokenized_df.drop("id").mapInArrow(
            _count_ids, "token_id int, count long"
        )
        counts_df = counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))
        # Both unpartitioned windows are small: one row per vocabulary entry here, and one row per file below.
        rank = row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
        total_tokens = (
            _write_and_reload(counts_df.withColumn("rank", rank), f"{folder}/ranks")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )

        n_partitions = max(
            math.ceil(total_tokens / ids_per_file),
            spark.sparkContext.defaultParallelism,
        )
        # Use the input partition id as the last range key so that duplicate rows can be split across partitions.
        encoded_df = (
            tokenized_df.withColumns(
                {"tie": xxhash64("plain"), "origin": spark_partition_id()}
            )
            .repartitionByRange(n_partitions, "id", "tie", "origin")
            .sortWithinPartitions("id", "tie")
            .select("id", spark_partition_id().alias("part"), "n_tokens", "plain")
            .mapInArrow(
                partial(_encode_partition, _read_ids_by_rank(spark, folder)),
                f"{id_field}, {_ENCODED_SCHEMA}",
            )
        )
        partition_sizes_df = (
            _write_and_reload(encoded_df, f"{folder}/tokens")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
    partition_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    _write_and_reload(
        partition_sizes_df.select("part", partition_offset.alias("ids_before")),
        f"{folder}/parts",
    )


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read a corpus as one row per document: its id, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on the id are pushed down to the files, which are sorted by id so that Spark can skip non-matching ones.
    """
    ids_by_rank = _read_ids_by_rank(spark, folder)

    @arrow_udf("array<int>")
    def decode_ids(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        sizes = n_tokens.to_numpy()
        offsets = sizes_to_offsets(sizes)
        ids = np.empty(offsets[-1], np.int32)
        for rows in iter_row_chunks(offsets, _ID_BATCH_SIZE):
            ranks = vbyte.decode(control[rows], data[rows], sizes[rows])
            ids[offsets[rows.start] : offsets[rows.stop]] = ids_by_rank.take(ranks)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    offsets_df = broadcast_if_small(spark.read.parquet(f"{folder}/parts"))
    return (
        spark.read.parquet(f"{folder}/tokens")
        .join(offsets_df, "part")
        .select(
            col("id").alias(id_column),
            (col("ids_before") + col("offset")).alias("start"),
            "n_tokens",
            decode_ids("control", "data", "n_tokens").alias("ids"),
        )
    )
