"""Tests for the live feed and webhook, using stubs that record their calls. API keys and URLs are fake."""

import json
import time
from collections import Counter
from io import BytesIO
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse
from uuid import uuid4

import pytest

from marquee.operators.calls import http_call
from marquee.periods import day_range
from marquee.plans.chart_load import fetch_unmerged_days
from marquee.plans.status import (
    SIGNED_MESSAGES,
    Outbox,
    RecordedWebhook,
    Webhook,
    build_signed_messages,
)
from marquee.schemas import RESPONSES, TASK_RUNS, WEBHOOK_RESPONSES
from marquee.sources.feed import Endpoint, LiveFeed, scan_feed
from marquee.store.charts import ChartStore
from marquee.store.markers import MERGE
from tests.faults import InjectedFailure, stopping_at
from tests.rows import (
    BOTH_DAYS,
    FIRST_DAY,
    SECOND_DAY,
    make_step_attempt,
    to_multiset,
    make_response_body,
    make_webhook_attempt,
    make_response,
    table,
)

FEED_URL = "https://feed.invalid/chart?key={key}&day={dt}&{url_param}"
FAKE_API_KEY = "made up/key"
EMPTY_RESPONSE_BODY = make_response_body([])


@pytest.fixture(autouse=True)
def secrets_in_the_tasks(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "CHART_FEED_KEY", FAKE_API_KEY)
    monkeypatch.setitem(
        spark.sparkContext.environment,
        "STATUS_WEBHOOK_URL",
        "https://chat.invalid/made-up-token",
    )


@pytest.fixture
def calls(tmp_path) -> Path:
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def recorded(calls_dir: Path) -> list[str]:
    return [call_file.read_text() for call_file in calls_dir.iterdir()]


def test_fetches_only_unmerged_days_and_retries_failures_once(spark, tmp_path, calls):
    def flaky_get(url):
        is_retry = url in [call_file.read_text() for call_file in calls.iterdir()]
        (calls / uuid4().hex).write_text(url)
        if url.endswith("repNationCd=F") or (
            url.endswith("multiMovieYn=Y") and not is_retry
        ):
            return 500, f"no luck with {url}"
        return 200, EMPTY_RESPONSE_BODY

    store = ChartStore.at(spark, str(tmp_path / "store"))
    store.markers.mark(MERGE, [FIRST_DAY])
    feed = LiveFeed(spark, Endpoint(FEED_URL, get=flaky_get), retry_seconds=0.5)
    results_df = fetch_unmerged_days(
        feed, store.markers.read(), BOTH_DAYS, store.responses
    )

    retried = to_multiset(results_df.filter("tries = 2"), "url_param", "ok")
    assert retried == {("multiMovieYn=Y", True): 1, ("repNationCd=F", False): 1}
    assert to_multiset(results_df.filter("tries = 1"), "dt", "ok", "records") == {
        (SECOND_DAY, True, 0): 3
    }
    assert [parse_qs(urlparse(url).query)["key"] for url in recorded(calls)] == [
        [FAKE_API_KEY]
    ] * 7
    first_attempt, retry = (
        store.responses.read()
        .filter("url_param = 'repNationCd=F'")
        .orderBy("fetched_at")
        .collect()
    )
    assert (retry.fetched_at - first_attempt.fetched_at).total_seconds() >= 0.5
    assert "key=***&" in first_attempt.body
    assert store.responses.read().count() == 7


def test_limits_concurrent_requests_to_five(spark, calls):
    def slow_get(url):
        start = time.time()
        time.sleep(0.1)
        (calls / uuid4().hex).write_text(f"{start} {time.time()}")
        return 200, EMPTY_RESPONSE_BODY

    results_df = scan_feed(
        LiveFeed(spark, Endpoint(FEED_URL, get=slow_get)),
        day_range("20240101", "20240109"),
    )
    intervals = [tuple(map(float, call.split())) for call in recorded(calls)]
    assert results_df.filter("ok").count() == len(intervals) == 40
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 5
    )


def test_fetches_all_known_pages_of_a_slice(spark, tmp_path):
    pages = [make_response(FIRST_DAY, "all", None, page=page) for page in (0, 1, 1)]
    for page in pages:
        (tmp_path / f"{page['request_id']}.json").write_text(EMPTY_RESPONSE_BODY)
    feed = LiveFeed(
        spark,
        Endpoint(tmp_path.as_uri() + "/{request_id}.json"),
        table(spark, RESPONSES, pages),
    )
    results_df = scan_feed(feed, [FIRST_DAY], max_tries=1)
    assert to_multiset(results_df.selectExpr("url_param = ''", "ok")) == {
        (True, True): 2,
        (False, False): 4,
    }


def test_missing_api_key_raises(spark):
    with pytest.raises(Exception, match="has no UNSET_KEY"):
        scan_feed(LiveFeed(spark, Endpoint(FEED_URL, "UNSET_KEY")), [FIRST_DAY])


def test_http_call_suppresses_errors_that_could_leak_the_url(tmp_path):
    assert (
        http_call((tmp_path / "missing").as_uri())
        == http_call("no address")
        == (None, None)
    )


def test_http_call_posts_json_and_returns_error_responses():
    http_error = HTTPError(
        "https://chat.invalid", 429, "slow down", {}, BytesIO(b"later")
    )
    with patch(
        "marquee.operators.calls.urlopen", side_effect=http_error
    ) as mock_urlopen:
        assert http_call("https://chat.invalid", '{"content":"봄"}') == (429, "later")
    (request,) = mock_urlopen.call_args.args
    assert (request.get_method(), request.get_header("Content-type")) == (
        "POST",
        "application/json",
    )
    assert json.loads(request.data) == {"content": "봄"}


def test_outbox_deduplicates_messages_and_retries_until_delivered(
    spark, tmp_path, calls
):
    def make_webhook(reject_text):
        def post(url, payload):
            (calls / uuid4().hex).write_text(payload)
            return (429 if reject_text in payload else 204), ""

        return Webhook(post=post)

    runs = [
        make_step_attempt("load", step, "2025-03-10 15:00", team='"봄"')
        for step in ("fetch", "merge")
    ]
    outbox = Outbox(spark, str(tmp_path / "outbox"), SIGNED_MESSAGES)
    for batch in (runs[:1], runs, runs):
        outbox.add(build_signed_messages(table(spark, TASK_RUNS, batch)))

    assert [
        outbox.deliver(make_webhook(reject_text))
        for reject_text in ("merge", "nothing", "nothing")
    ] == [1, 0, 0]
    assert Counter(recorded(calls)) == {
        '{"content":"load fetch 2025031100 OK / \\"봄\\""}': 1,
        '{"content":"load merge 2025031100 OK / \\"봄\\""}': 2,
    }


def make_outbox(spark, outbox_dir: Path, steps) -> Outbox:
    outbox = Outbox(spark, str(outbox_dir), SIGNED_MESSAGES)
    outbox.add(
        build_signed_messages(
            table(
                spark,
                TASK_RUNS,
                [make_step_attempt("load", step, "2025-03-10 15:00") for step in steps],
            )
        )
    )
    return outbox


def test_failure_between_batches_does_not_resend_messages(spark, tmp_path, calls):
    def post(url, payload):
        (calls / uuid4().hex).write_text(payload)
        return 204, ""

    outbox = make_outbox(spark, tmp_path, "abcdefghijkl")
    webhook = Webhook(post=post, concurrency=2, calls_per_task=2)
    with pytest.raises(InjectedFailure), stopping_at(f"{tmp_path}/receipts", 3):
        outbox.deliver(webhook)
    assert 0 < outbox.states().filter("delivered").count() == len(recorded(calls)) < 12
    assert outbox.deliver(webhook) == 0
    assert len(recorded(calls)) == len(set(recorded(calls))) == 12


def test_recorded_responses_are_consumed_in_order_at_most_once(spark, tmp_path):
    def make_attempt(step, minute, status):
        return make_webhook_attempt(
            "load", step, "2025-03-10 15:00", minute, status, body=f"said {status}"
        )

    def deliver(responses):
        outbox.deliver(RecordedWebhook(table(spark, WEBHOOK_RESPONSES, responses)))
        return set(
            to_multiset(
                outbox.states(),
                "step_name",
                "tries",
                "delivered",
                "http_status",
                "error_text",
            )
        )

    outbox = make_outbox(spark, tmp_path, "abc")
    attempts = [
        make_attempt("a", 1, 204),
        make_attempt("a", 1, 500),
        make_attempt("a", 0, None),
        make_attempt("b", 0, 200),
        make_attempt("z", 0, 204),
    ]
    unchanged_states = {("a", 2, True, 204, None), ("c", 0, False, None, None)}
    assert (
        deliver(attempts)
        == deliver(attempts)
        == {*unchanged_states, ("b", 1, False, 200, "said 200")}
    )
    assert deliver(
        [*attempts, make_attempt("b", 5, 204), make_attempt("a", 5, 204)]
    ) == {*unchanged_states, ("b", 2, True, 204, None)}
