"""Reliability reports for the feed, the hourly file deliveries and the scheduled workflows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from marquee.functions.labels import FILM_KEY
from marquee.functions.parsing import parse_as
from marquee.functions.slices import get_slice_name
from marquee.functions.timekeys import (
    HOUR_SECONDS,
    WAIT_SECONDS,
    hour_key,
    interval_seconds,
    interval_start,
)
from marquee.operators.carry import with_running_total
from marquee.reports.runs import STEP_KEY, is_success_or_skipped
from marquee.schemas import DOUBLE, INT
from marquee.sources.csv_files import split_records, parse_bigint
from marquee.sources.responses import (
    FIELD_MAPPING,
    REJECTION_REASONS,
    is_usable,
    latest_usable_responses,
)
from marquee.store.scratch import keep


def feed_failures(screened_df: DataFrame) -> DataFrame:
    """Count requests, attempts, failed attempts by reason and retry outcomes per day and slice.

    A request is ``rescued`` if its first attempt failed and a retry succeeded, ``unanswered`` if all attempts failed,
    and ``revised`` if its usable responses contain different records, ignoring JSON formatting and key order.
    """
    fetch_order = struct("fetched_at", "response_id")
    normalized_records = transform(
        "records", lambda record: sort_array(map_entries(record))
    )
    content_hash = when(is_usable(), xxhash64(to_json(normalized_records)))
    requests = screened_df.groupBy("dt", "url_param", "request_id").agg(
        count("*").alias("tries"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        bool_or(is_usable()).alias("answered"),
        min_by(is_usable(), fetch_order).alias("answered_at_once"),
        (F.min(content_hash) != F.max(content_hash)).alias("revised"),
    )
    return requests.groupBy(
        "dt", get_slice_name(col("url_param")).alias("slice_name")
    ).agg(
        count("*").alias("requests"),
        *(F.sum(metric).alias(metric) for metric in ("tries", *REJECTION_REASONS)),
        count_if(col("answered") & ~col("answered_at_once")).alias("rescued"),
        count_if(~col("answered")).alias("unanswered"),
        count_if("revised").alias("revised"),
    )


def list_anomalies(screened_df: DataFrame, share_tolerance: float = 1) -> DataFrame:
    """Count, per day, the chart lists that would be landed and those that show signs of truncation or corruption.

    A list is ``misnumbered`` if a record's ``rnum`` differs from its position, ``repeating`` if it contains a duplicate
    film, and ``unbalanced`` if its sales shares all parse but their sum differs from 100 by more than the tolerance.
    """
    records = latest_usable_responses(screened_df).select(
        "request_id", "dt", posexplode("records").alias("place", "record")
    )
    record = col("record")
    share = parse_as(record[FIELD_MAPPING["sales_share"]], DOUBLE).try_cast(
        "decimal(12, 4)"
    )
    films = records.groupBy(
        "request_id", "dt", record[FIELD_MAPPING[FILM_KEY]].alias(FILM_KEY)
    ).agg(
        count("*").alias("listings"),
        bool_and(
            parse_as(record[FIELD_MAPPING["rnum"]], INT).eqNullSafe(col("place") + 1)
        ).alias("numbered"),
        bool_and(share.isNotNull()).alias("readable"),
        F.sum(share).alias("share"),
    )
    list_checks = films.groupBy("request_id", "dt").agg(
        (~bool_and("numbered")).alias("misnumbered"),
        bool_or(col(FILM_KEY).isNotNull() & (col("listings") > 1)).alias("repeating"),
        (bool_and("readable") & (F.abs(F.sum("share") - 100) > share_tolerance)).alias(
            "unbalanced"
        ),
    )
    anomaly_counts = [
        count_if(anomaly).alias(anomaly)
        for anomaly in ("misnumbered", "repeating", "unbalanced")
    ]
    return list_checks.groupBy("dt").agg(count("*").alias("lists"), *anomaly_counts)


def file_revisions(deliveries: DataFrame) -> DataFrame:
    """Compare the first and latest delivery of each file that was delivered more than once.

    This shows whether an hour that was loaded early needs reloading. Records are compared as multisets, so order
    is ignored and duplicates count. Files that were never replaced are not parsed.
    """
    file_key = ["interval_start", "file_name"]
    arrival_order = struct("arrived_at", "file_id")
    side = col("side")
    first_last_ids = deliveries.groupBy(file_key).agg(
        array(min_by("file_id", arrival_order), max_by("file_id", arrival_order)).alias(
            "ends"
        )
    )
    ids_to_compare = first_last_ids.filter(col("ends")[0] != col("ends")[1]).select(
        posexplode("ends").alias("side", "file_id")
    )
    before, after = col("before"), col("after")
    record_counts = (
        split_records(deliveries.join(ids_to_compare, "file_id"))
        .groupBy(
            *file_key,
            parse_bigint("id").alias("id"),
            "name",
            parse_bigint("value").alias("value"),
        )
        .agg(
            *(
                count_if(col("accepted") & (side == index)).alias(name)
                for index, name in enumerate(("before", "after"))
            )
        )
    )
    return record_counts.groupBy(
        hour_key("interval_start").alias("hour_key"), "file_name"
    ).agg(
        F.sum(least(before, after)).alias("kept"),
        F.sum(greatest(after - before, lit(0))).alias("added"),
        F.sum(greatest(before - after, lit(0))).alias("removed"),
    )


def hourly_delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Return file arrival statistics for every Seoul hour from the first delivery to the last, including empty hours.

    A file is ``late`` if it first arrived more than an hour after its interval ended. Any load of the hour that ran
    before ``settled_at`` is stale. File contents are not read.
    """
    start = unix_seconds("interval_start")
    file_stats = deliveries.groupBy(start.alias("start"), "file_name").agg(
        count("*").alias("deliveries"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    hourly_stats = file_stats.groupBy("start").agg(
        count("*").alias("files"),
        count_if(
            col("first_at")
            > timestamp_seconds(col("start") + HOUR_SECONDS + WAIT_SECONDS)
        ).alias("late"),
        count_if(col("deliveries") > 1).alias("replaced"),
        F.max("last_at").alias("settled_at"),
    )
    hour_range = deliveries.agg(
        sequence(F.min(start), F.max(start), lit(HOUR_SECONDS)).alias("starts")
    )
    all_hours = (
        hour_range.select(explode("starts").alias("start"))
        .join(hourly_stats, "start", "left")
        .fillna(0)
    )
    return all_hours.select(
        hour_key(timestamp_seconds("start")).alias("hour_key"),
        *hourly_stats.drop("start").columns,
    )


def step_outcomes(task_runs: DataFrame) -> DataFrame:
    """Return each step's attempt, failure, retry and successful retry counts, and the duration of its successful attempts."""
    attempts = task_runs.select(
        "attempt_id",
        "workflow",
        "step_name",
        "try_number",
        "outcome",
        "started_at",
        "ended_at",
    )
    succeeded = col("outcome") == "success"
    is_retry = col("try_number") > 1
    duration_seconds = when(
        succeeded, (unix_micros("ended_at") - unix_micros("started_at")) / 1e6
    )
    return (
        attempts.distinct()
        .groupBy("workflow", "step_name")
        .agg(
            count("*").alias("attempts"),
            count_if(col("outcome") == "failed").alias("failures"),
            count_if(is_retry).alias("retries"),
            count_if(is_retry & succeeded).alias("rescued"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("longest_seconds"),
        )
    )


def workflow_load(task_runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return, per workflow and active clock hour, the attempts started, the ``peak`` concurrency,
    and the attempts started while concurrency exceeded ``limit``.

    Concurrency is a running total of +1 at each start and -1 at each end, which avoids a self-join. Each attempt also
    emits an event at every hour boundary it crosses. The log cannot distinguish a long-running attempt from a crashed
    one, so an attempt with no end time is excluded from the peak and counted as ``unended`` in the hour it started.
    """
    attempts = task_runs.filter(col("started_at").isNotNull()).select(
        "attempt_id", "workflow", "started_at", "ended_at"
    )
    start = col("started_at")
    end = greatest("started_at", "ended_at")
    event_time = col("instant")
    first_hour, last_hour = (
        unix_seconds(interval_start(ts, lit("hourly"))) for ts in (start, end)
    )
    hour_boundaries = transform(
        sequence(first_hour, last_hour, lit(HOUR_SECONDS)), timestamp_seconds
    )
    event_times = array_union(
        array(start, end), F.filter(hour_boundaries, lambda hour: hour > start)
    )
    concurrency_deltas = keep(
        attempts.distinct()
        .withColumn("instant", explode(event_times))
        .groupBy("workflow", "instant")
        .agg(
            count_if(event_time == start).alias("starts"),
            (count_if(event_time == start) - count_if(event_time == end)).alias(
                "change"
            ),
            count_if(col("ended_at").isNull()).alias("unended"),
        )
    )
    return (
        with_running_total(
            concurrency_deltas, ["workflow"], "instant", "change", "running"
        )
        .filter((col("starts") > 0) | (col("running") > 0))
        .groupBy(
            "workflow", interval_start("instant", lit("hourly")).alias("interval_start")
        )
        .agg(
            F.sum("starts").alias("starts"),
            F.max("running").alias("peak"),
            F.sum(when(col("running") > limit, col("starts")).otherwise(0)).alias(
                "over_limit"
            ),
            F.sum("unended").alias("unended"),
        )
    )


def early_starts(task_runs: DataFrame) -> DataFrame:
    """Return the intervals for which a step started before its previous interval had succeeded or been skipped.

    A step that depends on its previous output, such as the label dimension, may then have read stale input.
    ``previous_done_at`` is when the previous interval first succeeded or was skipped, or null if neither happened.
    """
    start = interval_start("logical_ts", col("cadence")).alias("interval_start")
    intervals = task_runs.groupBy(*STEP_KEY, start).agg(
        F.min("started_at").alias("started_at"),
        F.min(when(is_success_or_skipped(), col("ended_at"))).alias("done_at"),
    )
    step_window = Window.partitionBy(STEP_KEY).orderBy("interval_start")
    start_seconds = unix_seconds("interval_start")
    gap = start_seconds - lag(start_seconds).over(step_window)
    previous_done_at = when(
        gap == interval_seconds(col("cadence")), lag("done_at").over(step_window)
    )
    started_in_order = coalesce(
        col("previous_done_at") <= col("started_at"), lit(False)
    )
    return (
        intervals.withColumns({"gap": gap, "previous_done_at": previous_done_at})
        .filter(
            col("gap").isNotNull() & col("started_at").isNotNull() & ~started_in_order
        )
        .drop("gap", "done_at")
    )
