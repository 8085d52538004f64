"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marquee.session import using_settings
from marquee.settings import get_size_bytes

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20


class WorkerCachedModel:
    """A model built once per Python worker from broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, model_factory: Callable, *data: object):
        self._build = model_factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's model, building it on first use."""
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = self._build(*cache["data"])
        return cache["model"]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 2 MiB, or to the session's limit if that is lower.

    The limit is soft: a batch ends with the row that reaches it. Text data fills Spark's default 64 MiB batches, and
    every task holds several copies of a batch outside the executor heap.
    """
    return using_settings(
        spark,
        {
            _BATCH_BYTES_CONF: str(
                min(get_size_bytes(spark, _BATCH_BYTES_CONF), _MAX_BATCH_BYTES)
            )
        },
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a byte buffer and row offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_column(rows: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list column from one numeric array per row."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets([len(row) for row in rows]), pa.int32()), values
    )


def iter_row_chunks(offsets: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_items`` items to bound memory use. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
