"""Status messages for successful workflow steps.

Messages are written to an outbox and delivered from there, so a chat service outage does not block data jobs.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    max_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from marquee.functions.timekeys import hour_key, month_key
from marquee.operators.calls import (
    CALLS_PER_TASK,
    HttpResult,
    call_in_batches,
    http_call,
    require_env_var,
)
from marquee.operators.ranking import get_latest_per_group
from marquee.operators.skew import salted_left_join, with_group_aggregates
from marquee.periods import in_periods, list_periods
from marquee.schemas import BOOLEAN, TIMESTAMP, INT, LONG, STRING, schema_of
from marquee.session import cached
from marquee.store.partitioned import MONTHLY, BatchLog
from marquee.store.scratch import ScratchSpace

MESSAGE_KEY = ["workflow", "step_name", "hour_key"]
OK_MESSAGES = schema_of(**dict.fromkeys([*MESSAGE_KEY, "message", "payload"], STRING))
SIGNED_MESSAGES = schema_of(
    **dict.fromkeys([*MESSAGE_KEY, "message", "heartbeat", "payload"], STRING)
)
_RESPONSE_SCHEMA = schema_of(
    post_id=LONG, posted_at=TIMESTAMP, http_status=INT, body=STRING
)
_STATE_SCHEMA = schema_of(
    tries=INT,
    delivered=BOOLEAN,
    post_id=LONG,
    posted_at=TIMESTAMP,
    http_status=INT,
    error_text=STRING,
)
_RECEIPT_SCHEMA = schema_of(
    _STATE_SCHEMA, **dict.fromkeys([*MESSAGE_KEY, "month_key"], STRING)
)
# The only HTTP status that confirms delivery. A 200 response can be a sign-in page.
SUCCESS_STATUS = 204

# Takes the pending messages with their delivery state and yields batches of attempted messages, each with its
# key, cumulative ``tries`` and last response. Each batch is evaluated exactly once.
Poster = Callable[[DataFrame], Iterator[DataFrame]]

# Message templates.
OK_FORMAT = "%s %s %s OK"
SIGNED_FORMAT = "%s %s %s OK / %s"
HEARTBEAT_FORMAT = "time %s: %s / %s"


def _successful_attempts(runs: DataFrame) -> DataFrame:
    return runs.filter(col("outcome") == "success").withColumn(
        "hour_key", hour_key("logical_ts")
    )


def _payload() -> Column:
    return to_json(struct(col("message").alias("content")))


def build_signed_messages(runs: DataFrame) -> DataFrame:
    """Build one message and one heartbeat per successful step and Seoul hour, both including the team name."""
    steps = (
        _successful_attempts(runs)
        .groupBy(MESSAGE_KEY)
        .agg(coalesce(F.min("team"), lit("unknown")).alias("team"))
    )
    return steps.select(
        *MESSAGE_KEY,
        format_string(SIGNED_FORMAT, *MESSAGE_KEY, "team").alias("message"),
        format_string(HEARTBEAT_FORMAT, "hour_key", "team", "step_name").alias(
            "heartbeat"
        ),
    ).withColumn("payload", _payload())


def build_ok_messages(runs: DataFrame) -> DataFrame:
    """Build one message per successful step and Seoul hour. It omits the team, so later log rows cannot change it."""
    steps = _successful_attempts(runs).select(MESSAGE_KEY).distinct()
    return steps.withColumn(
        "message", format_string(OK_FORMAT, *MESSAGE_KEY)
    ).withColumn("payload", _payload())


@dataclass(frozen=True)
class Webhook:
    """A chat webhook client. The URL contains a token, so it is read from the environment inside the tasks."""

    url_variable: str = "STATUS_WEBHOOK_URL"
    post: Callable[[str, str], HttpResult] = http_call
    concurrency: int = 5
    calls_per_task: int = CALLS_PER_TASK

    def __call__(self, pending: DataFrame) -> Iterator[DataFrame]:
        """Make one delivery attempt for each pending message."""
        post, url_variable = self.post, self.url_variable

        def send(payload: str, **_: object) -> dict:
            status, body = post(require_env_var(url_variable), payload)
            return {
                "post_id": uuid4().int >> 65,
                "posted_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }

        attempts = pending.select(
            *MESSAGE_KEY, "payload", (col("tries") + 1).alias("tries")
        )
        return call_in_batches(
            attempts, send, _RESPONSE_SCHEMA, self.concurrency, self.calls_per_task
        )


@dataclass(frozen=True)
class RecordedWebhook:
    """Replays each message's recorded responses in order, one per attempt, until one succeeds or none remain."""

    responses: DataFrame

    def __call__(self, pending: DataFrame) -> Iterator[DataFrame]:
        sort_key = struct("posted_at", "post_id")
        responses = self.responses.withColumn("hour_key", hour_key("message_hour"))
        states = pending.select(*MESSAGE_KEY, "tries", sort_key.alias("last_seen"))
        with ScratchSpace(pending.sparkSession) as scratch:
            joined = salted_left_join(responses, states, MESSAGE_KEY)
            new_responses = scratch.keep(
                joined.filter((col("tries") == 0) | (sort_key > col("last_seen")))
            )
            first_success = F.min(when(col("http_status") == SUCCESS_STATUS, sort_key))
            yield (
                with_group_aggregates(
                    new_responses, MESSAGE_KEY, acceptance=first_success
                )
                .filter(col("acceptance").isNull() | (sort_key <= col("acceptance")))
                .groupBy(*MESSAGE_KEY, "tries")
                .agg(
                    count("*").cast("int").alias("more"),
                    max_by(struct(*_RESPONSE_SCHEMA.names), sort_key).alias("last"),
                )
                .select(
                    *MESSAGE_KEY, (col("tries") + col("more")).alias("tries"), "last.*"
                )
            )


class Outbox:
    """An append-only table with one message per step and hour, even if messages arrive late or repeatedly."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._messages = BatchLog(
            spark, f"{root}/messages", schema_of(schema, month_key=STRING), MONTHLY
        )
        self._receipts = BatchLog(spark, f"{root}/receipts", _RECEIPT_SCHEMA, MONTHLY)

    def add(self, messages: DataFrame) -> None:
        """Append messages that are not already in the outbox. The lookup covers only the incoming hours."""
        with cached(messages):
            hours = list_periods(messages, "hour_key")
            existing = self._messages.read({hour[:6] for hour in hours}).filter(
                in_periods(hours, "hour_key")
            )
            new_messages = messages.join(existing, MESSAGE_KEY, "left_anti")
            self._messages.add(
                new_messages.withColumn("month_key", month_key("hour_key")), uuid4().hex
            )

    def read(self) -> DataFrame:
        """Return all messages in the outbox."""
        return self._messages.read().drop("month_key")

    def states(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the messages for ``months`` (default: all) with ``tries``, ``delivered`` and the last response."""
        latest_receipts = get_latest_per_group(
            self._receipts.read(months), MESSAGE_KEY, "tries"
        ).select(*MESSAGE_KEY, *_STATE_SCHEMA.names)
        joined = (
            self._messages.read(months)
            .drop("month_key")
            .join(latest_receipts, MESSAGE_KEY, "left")
        )
        return joined.fillna({"tries": 0, "delivered": False})

    def deliver(self, post: Poster, months: Collection[str] | None = None) -> int:
        """Post undelivered messages and return the number still pending.

        Delivery is at-least-once: state is saved after each batch, so an interruption may resend one batch but
        loses no messages.
        """
        is_delivered = col("http_status").eqNullSafe(SUCCESS_STATUS)
        state_columns = {
            "delivered": is_delivered,
            "error_text": when(~is_delivered, col("body")),
        }
        for batch in post(self.states(months).filter("NOT delivered")):
            self._receipts.add(
                batch.withColumns(
                    {**state_columns, "month_key": month_key("hour_key")}
                ),
                uuid4().hex,
            )
        return self.states(months).filter("NOT delivered").count()
