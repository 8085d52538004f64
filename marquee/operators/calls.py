"""Per-row calls to a remote service with bounded concurrency."""

import math
import os
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.schemas import schema_of
from marquee.store.scratch import ScratchSpace, create_persistent_scratch

# An HTTP status and body; both are None if no response was received.
HttpResult = tuple[int | None, str | None]

_TIMEOUT_SECONDS = 30
CALLS_PER_TASK = 200


def require_env_var(name: str) -> str:
    """Return a required environment variable, raising ``LookupError`` if it is unset or empty."""
    if not (value := os.environ.get(name)):
        raise LookupError(f"the executors' environment has no {name}")
    return value


def http_call(url: str, json_body: str | None = None) -> HttpResult:
    """GET ``url``, or POST ``json_body`` to it. Errors are suppressed, as they could leak secrets in the URL."""
    try:
        request = Request(url, headers={"User-Agent": "marquee"})
        if json_body is not None:
            request.data = json_body.encode()
            request.add_header("Content-Type", "application/json")
        try:
            response = urlopen(request, timeout=_TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read().decode(
                "utf-8", errors="replace"
            )
    except (OSError, HTTPException, ValueError):
        return None, None


def call_in_batches(
    df: DataFrame,
    call: Callable[..., dict],
    result_schema: StructType,
    concurrency: int,
    calls_per_task: int = CALLS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield batches of rows enriched with the result of ``call(**row)``, with at most ``concurrency`` calls at a time.

    Batches are lazy and make their calls when evaluated, so write each exactly once before requesting the next. A
    task retry then repeats only its own partition of one batch, about ``calls_per_task`` calls.
    """
    schema = schema_of(df.schema, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def call_sequentially(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for row in record_batch.to_pylist():
                yield pa.RecordBatch.from_pylist([row | call(**row)], arrow_schema)

    with ScratchSpace(df.sparkSession) as scratch:
        # Each batch is a hash range, so storing rows sorted by hash lets it skip most data outside that range.
        hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
        pending = scratch.keep(df.withColumn("_turn", hash_fraction).orderBy("_turn"))
        num_batches = max(
            math.ceil(pending.count() / (concurrency * calls_per_task)), 1
        )
        for index in range(num_batches):
            batch = pending.where(
                (col("_turn") >= index / num_batches)
                & (col("_turn") < (index + 1) / num_batches)
            )
            yield batch.drop("_turn").repartition(concurrency).mapInArrow(
                call_sequentially, schema
            )


def call_for_each(
    df: DataFrame,
    call: Callable[..., dict],
    result_schema: StructType,
    concurrency: int,
) -> DataFrame:
    """Eagerly materialise the output of ``call_in_batches``, as a lazy plan would repeat the calls on every action."""
    path = create_persistent_scratch(df.sparkSession).path()
    for batch in call_in_batches(df, call, result_schema, concurrency):
        batch.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema_of(df.schema, result_schema)).parquet(
        path
    )
