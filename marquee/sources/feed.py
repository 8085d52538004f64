"""Read the chart feed as a DataFrame, either from the live API or by replaying recorded responses."""

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, asc, col, desc, lit, when, xxhash64

from marquee.functions.slices import SLICES, Slice
from marquee.operators.calls import (
    HttpResult,
    call_for_each,
    http_call,
    require_env_var,
)
from marquee.operators.ranking import get_top_n_per_group
from marquee.operators.skew import broadcast_period_summary
from marquee.periods import in_periods
from marquee.schemas import TIMESTAMP, INT, RESPONSES, STRING, schema_of
from marquee.session import create_local_df
from marquee.sources.responses import RECORD_PATH, is_usable, validate_responses

# Takes days, slices and the maximum attempts per request, and returns the response to each attempt,
# numbered from 1 in ``try_number``.
Fetcher = Callable[[Collection[str] | None, Sequence[Slice], int], DataFrame]

MAX_TRIES = 2

_DAY_SLICES = schema_of(dt=STRING, url_param=STRING)
_RESPONSE_SCHEMA = schema_of(fetched_at=TIMESTAMP, http_status=INT, body=STRING)


def scan_feed(
    fetch: Fetcher,
    days: Collection[str] | None = None,
    slices: Sequence[Slice] = SLICES,
    max_tries: int = MAX_TRIES,
    record_path: str = RECORD_PATH,
) -> DataFrame:
    """Fetch ``slices`` for ``days`` from the feed and return the result of each request."""
    return request_results(fetch(days, slices, max_tries), record_path)


def request_results(attempts: DataFrame, record_path: str = RECORD_PATH) -> DataFrame:
    """Return one row per request: its first usable response, or else its last attempt with ``ok`` set to false.

    A request that exhausts its retries is reported this way and does not abort the others.
    """
    outcomes = validate_responses(attempts, record_path).select(
        "request_id",
        "dt",
        "url_param",
        col("try_number").alias("tries"),
        "response_id",
        is_usable().alias("ok"),
        array_size("records").alias("records"),
        when(is_usable(), col("body")).alias("body"),
    )
    first_success_else_last = [
        when(col("ok"), col("tries")).asc_nulls_last(),
        desc("tries"),
    ]
    return get_top_n_per_group(
        outcomes, ["request_id"], first_success_else_last, 1
    ).drop("place")


@dataclass(frozen=True)
class RecordedFeed:
    """A fetcher that replays a request's nth recorded response as its nth attempt. ``days=None`` selects all days."""

    responses: DataFrame

    def __call__(
        self, days: Collection[str] | None, slices: Sequence[Slice], max_tries: int
    ) -> DataFrame:
        selected = self.responses.filter(
            col("url_param").isin([chart_slice.url_param for chart_slice in slices])
        )
        if days is not None:
            selected = selected.filter(in_periods(days))
        attempts = get_top_n_per_group(
            selected, ["request_id"], [asc("fetched_at"), asc("response_id")], max_tries
        )
        return attempts.withColumnRenamed("place", "try_number")


@dataclass(frozen=True)
class Endpoint:
    """The live API. ``url`` is a template that may use ``{dt}``, ``{url_param}``, ``{request_id}`` and ``{key}``.

    The API key is read from the environment variable named by ``key_variable`` inside the tasks, so it never appears
    in a query plan, config or event log. If the API echoes the key back, it is redacted from the stored body.
    """

    url: str
    key_variable: str = "CHART_FEED_KEY"
    get: Callable[[str], HttpResult] = http_call

    def ask(self, request_id: int, dt: str, url_param: str) -> dict:
        """Send a request once and return the fetch time, HTTP status and redacted body."""
        api_key = require_env_var(self.key_variable) if "{key}" in self.url else ""
        encoded_key = quote(api_key, safe="")
        status, body = self.get(
            self.url.format(
                dt=dt, url_param=url_param, request_id=request_id, key=encoded_key
            )
        )
        if api_key and body:
            body = body.replace(encoded_key, "***").replace(api_key, "***")
        return {"fetched_at": datetime.now(UTC), "http_status": status, "body": body}


@dataclass(frozen=True)
class LiveFeed:
    """A fetcher that calls the API for each day and slice with bounded concurrency, and retries failed requests.

    If a slice spans several lists, ``lists`` identifies them by ``dt``, ``url_param`` and ``request_id``. Any other
    slice gets a single request.
    """

    spark: SparkSession
    endpoint: Endpoint
    lists: DataFrame | None = None
    concurrency: int = 5
    retry_seconds: float = 3
    record_path: str = RECORD_PATH

    def __call__(
        self, days: Collection[str] | None, slices: Sequence[Slice], max_tries: int
    ) -> DataFrame:
        if days is None:
            raise ValueError("the live feed must be told which days to fetch")
        pending = self._requests(days, slices)
        attempts = []
        for attempt_number in range(1, max_tries + 1):
            if attempts:
                if pending.isEmpty():
                    break
                time.sleep(self.retry_seconds)
            raw_responses = call_for_each(
                pending, self.endpoint.ask, _RESPONSE_SCHEMA, self.concurrency
            )
            responses = raw_responses.withColumn(
                "response_id", xxhash64("request_id", "fetched_at")
            )
            attempts.append(
                responses.select(
                    *RESPONSES.names, lit(attempt_number).alias("try_number")
                )
            )
            pending = (
                validate_responses(responses, self.record_path)
                .filter(~is_usable())
                .select(pending.columns)
            )
        return reduce(DataFrame.unionByName, attempts)

    def _requests(self, days: Collection[str], slices: Sequence[Slice]) -> DataFrame:
        day_slices = create_local_df(
            self.spark,
            _DAY_SLICES,
            [(day, s.url_param) for day in days for s in slices],
        )
        default_request_id = xxhash64(*_DAY_SLICES.names)
        if self.lists is None:
            return day_slices.withColumn("request_id", default_request_id)
        lists = self.lists.select(*_DAY_SLICES.names, "request_id")
        matched_requests = lists.join(
            broadcast_period_summary(day_slices), _DAY_SLICES.names
        ).distinct()
        unmatched_slices = day_slices.subtract(
            matched_requests.select(_DAY_SLICES.names).distinct()
        )
        return matched_requests.unionByName(
            unmatched_slices.withColumn("request_id", default_request_id)
        )
