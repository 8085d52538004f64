"""DuckDB SQL equivalents of the ``runs`` queries."""

from marquee.queries.common_sql import format_seoul_time, schedule_interval
from marquee.queries.hourly_sql import CURRENT_RECORDS


def _format_dates(ts_expr: str) -> str:
    return f"""
    strftime({ts_expr}, '%Y-%m-%d') AS ds, strftime({ts_expr}, '%Y%m%d') AS ds_nodash,
    strftime({ts_expr}, '%Y-%m-%dT%H:%M:%S+00:00') AS ts, strftime({ts_expr}, '%Y%m%dT%H%M%S') AS ts_nodash,
    strftime({ts_expr}, '%Y%m%dT%H%M%S+0000') AS ts_nodash_with_tz
    """


_RUNS = f"SELECT DISTINCT workflow, cadence, logical_ts, {schedule_interval('logical_ts', 'cadence')} FROM task_runs"

FORMATTED_DATES = (
    f"SELECT attempt_id, logical_ts, {_format_dates('logical_ts')} FROM task_runs"
)

SEOUL_HOURS = f"""
SELECT attempt_id, logical_ts, {format_seoul_time("logical_ts")} AS hour_key,
    {format_seoul_time("logical_ts", "%Y")} AS year, {format_seoul_time("logical_ts", "%m")} AS month,
    {format_seoul_time("logical_ts", "%d")} AS day, {format_seoul_time("logical_ts", "%H")} AS hour
FROM task_runs
"""

RUN_CONTEXTS = f"""
SELECT workflow, cadence, logical_ts, interval_start, interval_start + step AS interval_end,
    {_format_dates("interval_start")}, {format_seoul_time("interval_start", "%Y-%m-%dT%H:%M:%S+09:00")} AS local_ts,
    {format_seoul_time("interval_start")} AS hour_key, {format_seoul_time("interval_start", "%Y/%m/%d/%H")} AS folder
FROM ({_RUNS})
"""

_ADJACENT_DAYS = ", ".join(
    f"strftime(interval_start {offset}, '{date_format}') AS {prefix}_ds{suffix}"
    for date_format, suffix in (("%Y-%m-%d", ""), ("%Y%m%d", "_nodash"))
    for prefix, offset in (
        ("prev", "- step"),
        ("next", "+ step"),
        ("yesterday", "- INTERVAL 24 HOUR"),
        ("tomorrow", "+ INTERVAL 24 HOUR"),
    )
)

ADJACENT_RUN_DATES = f"""
SELECT workflow, cadence, logical_ts, interval_start - step AS prev_execution_date,
    interval_start + step AS next_execution_date, {_ADJACENT_DAYS}
FROM ({_RUNS})
"""

INTERVAL_ACTIVITY = f"""
SELECT grain, interval_start, interval_start + step AS interval_end, count(DISTINCT attempt_id) AS attempts,
    count(DISTINCT attempt_id) FILTER (outcome = 'failed') AS failures,
    count(DISTINCT attempt_id) FILTER (try_number > 1) AS retries, count(DISTINCT workflow) AS workflows
FROM (
    SELECT *, {schedule_interval("started_at", "grain")}
    FROM (SELECT *, unnest(['hourly', 'daily']) AS grain FROM task_runs WHERE started_at IS NOT NULL)
) GROUP BY ALL
"""

INTERVALS_TO_CATCH_UP = f"""
WITH tries AS (SELECT *, {schedule_interval("logical_ts", "cadence")} FROM task_runs), expected AS (
    SELECT workflow, cadence, step_name,
        unnest(generate_series(min(interval_start), max(interval_start), min(step))) AS interval_start
    FROM tries GROUP BY workflow, cadence, step_name
)
SELECT workflow, cadence, step_name, interval_start, count(DISTINCT attempt_id) AS attempts,
    CASE WHEN attempts = 0 THEN 'never_ran' WHEN bool_or(outcome = 'failed') THEN 'failed'
        ELSE 'unfinished' END AS reason
FROM expected LEFT JOIN tries USING (workflow, cadence, step_name, interval_start)
GROUP BY workflow, cadence, step_name, interval_start HAVING count(*) FILTER (outcome IN ('success', 'skipped')) = 0
"""

RESUME_POINTS = """
WITH tries AS (
    SELECT *, attempt_id = max(attempt_id) OVER (PARTITION BY workflow, logical_ts, step_name) AS is_last FROM task_runs
), runs AS (
    SELECT workflow, logical_ts, min(started_at) AS started_at, max(ended_at) AS ended_at,
        bool_and(coalesce(outcome, '') IN ('success', 'skipped')) FILTER (is_last) AS succeeded
    FROM tries GROUP BY workflow, logical_ts
)
SELECT runs.workflow, runs.logical_ts, runs.succeeded,
    past.logical_ts AS prev_logical_ts, past.started_at AS prev_started_at, past.ended_at AS prev_ended_at
FROM runs ASOF LEFT JOIN (SELECT * FROM runs WHERE succeeded) AS past
    ON past.workflow = runs.workflow AND past.logical_ts < runs.logical_ts
"""

SUCCESSFUL_STEPS = f"""
SELECT workflow, step_name, {format_seoul_time("logical_ts")} AS hour_key, coalesce(min(team), 'unknown') AS team
FROM task_runs WHERE outcome = 'success' GROUP BY workflow, step_name, hour_key
"""

SIGNED_MESSAGES = f"""
SELECT workflow, step_name, hour_key, concat_ws(' ', workflow, step_name, hour_key, 'OK /', team) AS message,
    'time ' || hour_key || ': ' || team || ' / ' || step_name AS heartbeat,
    json_object('content', message)::VARCHAR AS payload
FROM ({SUCCESSFUL_STEPS})
"""

DELIVERY_STATES = f"""
WITH numbered AS (
    SELECT *, {format_seoul_time("message_hour")} AS hour_key,
        row_number() OVER (PARTITION BY workflow, step_name, message_hour ORDER BY posted_at, post_id) AS try
    FROM webhook_responses
), last_tries AS (
    SELECT * FROM numbered WINDOW own AS (PARTITION BY workflow, step_name, message_hour)
    QUALIFY try = coalesce(min(try) FILTER (http_status = 204) OVER own, max(try) OVER own)
)
SELECT workflow, step_name, hour_key, message, coalesce(try, 0)::INT AS tries,
    http_status IS NOT DISTINCT FROM 204 AS delivered, post_id, posted_at, http_status,
    CASE WHEN NOT delivered THEN body END AS error_text
FROM ({SIGNED_MESSAGES}) LEFT JOIN last_tries USING (workflow, step_name, hour_key)
"""

LOAD_WINDOWS = f"""
WITH last_tries AS (
    SELECT * FROM task_runs
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY workflow, cadence, logical_ts, step_name)
), runs AS (
    SELECT workflow, cadence, logical_ts, interval_start, interval_start + step AS interval_end,
        bool_and(coalesce(outcome, '') IN ('success', 'skipped')) AS succeeded
    FROM last_tries JOIN ({_RUNS}) USING (workflow, cadence, logical_ts) GROUP BY ALL
), windows AS (
    SELECT runs.* EXCLUDE (succeeded),
        past.interval_start AS prev_interval_start, past.interval_end AS prev_interval_end
    FROM runs ASOF LEFT JOIN (SELECT * FROM runs WHERE succeeded) AS past
        ON past.workflow = runs.workflow AND past.cadence = runs.cadence AND past.logical_ts < runs.logical_ts
), inputs AS (
    SELECT 'daily' AS kind, timezone('UTC', strptime(dt || '1010', '%Y%m%d%H%M')) AS instant, count(*) AS size
    FROM chart_raw GROUP BY dt
    UNION ALL
    SELECT 'hourly', interval_start, count(*) FROM ({CURRENT_RECORDS}) GROUP BY interval_start
)
SELECT *, (
    SELECT coalesce(sum(size), 0)::BIGINT FROM inputs
    WHERE kind = cadence AND instant < interval_end AND instant >= coalesce(prev_interval_end, instant)
) AS rows_due FROM windows
"""
