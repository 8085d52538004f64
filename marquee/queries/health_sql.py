"""DuckDB SQL equivalents of the ``health`` queries."""

from marquee.queries.common_sql import format_seoul_time, schedule_interval
from marquee.queries.feed_sql import LANDED_ROWS, RESPONSE_TAGS, VALIDATED_RESPONSES
from marquee.queries.hourly_sql import ACCEPTED_RECORDS


def _set_operation_count(left_id: str, operation: str, right_id: str) -> str:
    select_prefix = "SELECT content FROM copies WHERE file_id ="
    return f"(SELECT count(*) FROM ({select_prefix} {left_id} {operation} {select_prefix} {right_id}))"


FEED_FAILURES = f"""
WITH tries AS (
    SELECT *, bool_or(usable) OVER request AS answered,
        count(DISTINCT list_transform(record_list, lambda one: list_sort(map_entries(one::MAP(VARCHAR, VARCHAR)))))
            FILTER (usable) OVER request AS different_answers,
        first(usable) OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS answered_at_once
    FROM ({VALIDATED_RESPONSES}) JOIN ({RESPONSE_TAGS}) USING (response_id, dt)
    WINDOW request AS (PARTITION BY request_id)
)
SELECT dt, slice_name, count(DISTINCT request_id) AS requests, count(*) AS tries,
    count(*) FILTER (http_status IS NULL) AS no_answer, count(*) FILTER (http_status <> 200) AS http_error,
    count(*) FILTER (http_status = 200 AND body IS NULL) AS no_body,
    count(*) FILTER (http_status = 200 AND NOT json_valid(body)) AS invalid_json,
    count(*) FILTER (http_status = 200 AND json_valid(body) AND NOT usable) AS no_records,
    count(DISTINCT request_id) FILTER (answered AND NOT answered_at_once) AS rescued,
    count(DISTINCT request_id) FILTER (NOT answered) AS unanswered,
    count(DISTINCT request_id) FILTER (different_answers > 1) AS revised
FROM tries GROUP BY dt, slice_name
"""

LIST_ANOMALIES = f"""
WITH landed AS ({LANDED_ROWS}), lists AS (
    SELECT response_id, dt, count(movie_cd) > count(DISTINCT movie_cd) AS repeating,
        count(share) = count(*) AND abs(sum(share) - 100) > 1 AS unbalanced
    FROM (SELECT *, TRY_CAST(sales_share AS DECIMAL(12, 4)) AS share FROM landed) GROUP BY response_id, dt
), numbering AS (
    SELECT response_id, list_bool_and(list_transform(record_list, lambda record, place:
        coalesce(regexp_full_match(record ->> 'rnum', ' *[+]?0*' || place || ' *'), false))) AS numbered
    FROM ({VALIDATED_RESPONSES}) WHERE usable
)
SELECT dt, count(*) AS lists, count(*) FILTER (NOT numbered) AS misnumbered, count(*) FILTER (repeating) AS repeating,
    count(*) FILTER (unbalanced) AS unbalanced
FROM lists JOIN numbering USING (response_id) GROUP BY dt
"""

FILE_REVISIONS = f"""
WITH replaced AS (
    SELECT {format_seoul_time("interval_start")} AS hour_key, file_name,
        first(file_id ORDER BY arrived_at, file_id) AS first_id, last(file_id ORDER BY arrived_at, file_id) AS last_id
    FROM hourly_files GROUP BY ALL HAVING count(*) > 1
), copies AS (
    SELECT file_id, (id, name, value, row_number() OVER (PARTITION BY file_id, id, name, value)) AS content
    FROM ({ACCEPTED_RECORDS})
)
SELECT hour_key, file_name, {_set_operation_count("first_id", "INTERSECT", "last_id")} AS kept,
    {_set_operation_count("last_id", "EXCEPT", "first_id")} AS added, {_set_operation_count("first_id", "EXCEPT", "last_id")} AS removed
FROM replaced
"""

HOURLY_DELIVERY_STATS = f"""
WITH hours AS (
    SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 1 HOUR)) AS interval_start
    FROM hourly_files
), files AS (
    SELECT interval_start, file_name, count(*) AS deliveries, min(arrived_at) AS first_at, max(arrived_at) AS last_at
    FROM hourly_files GROUP BY ALL
)
SELECT {format_seoul_time("interval_start")} AS hour_key, count(file_name) AS files,
    count(*) FILTER (first_at > interval_start + INTERVAL 2 HOUR) AS late,
    count(*) FILTER (deliveries > 1) AS replaced, max(last_at) AS settled_at
FROM hours LEFT JOIN files USING (interval_start) GROUP BY hour_key
"""

STEP_OUTCOMES = """
SELECT workflow, step_name, count(*) AS attempts, count(*) FILTER (outcome = 'failed') AS failures,
    count(*) FILTER (try_number > 1) AS retries, count(*) FILTER (try_number > 1 AND outcome = 'success') AS rescued,
    avg(took) FILTER (outcome = 'success') AS mean_seconds, max(took) FILTER (outcome = 'success') AS longest_seconds
FROM (SELECT DISTINCT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS took FROM task_runs)
GROUP BY workflow, step_name
"""

WORKFLOW_LOAD = """
WITH tries AS (
    SELECT DISTINCT attempt_id, workflow, started_at, ended_at FROM task_runs WHERE started_at IS NOT NULL
), moments AS (
    SELECT workflow, started_at AS instant, true AS is_start, ended_at IS NULL AS unended FROM tries
    UNION ALL
    SELECT workflow, unnest(generate_series(date_trunc('hour', min(started_at)), max(ended_at), INTERVAL 1 HOUR)),
        false, false
    FROM tries GROUP BY workflow
), company AS (
    SELECT *, (
        SELECT count(*) FROM tries
        WHERE tries.workflow = moments.workflow AND started_at <= instant AND ended_at > instant
    ) AS running FROM moments
)
SELECT workflow, date_trunc('hour', instant) AS interval_start, count(*) FILTER (is_start) AS starts,
    max(running) AS peak, count(*) FILTER (is_start AND running > 5) AS over_limit, count(*) FILTER (unended) AS unended
FROM company WHERE is_start OR running > 0 GROUP BY workflow, interval_start
"""

EARLY_STARTS = f"""
WITH intervals AS (
    SELECT workflow, cadence, step_name, interval_start, step, min(started_at) AS started_at,
        min(ended_at) FILTER (outcome IN ('success', 'skipped')) AS done_at,
        min(interval_start) OVER (PARTITION BY workflow, cadence, step_name) AS first_start
    FROM (SELECT *, {schedule_interval("logical_ts", "cadence")} FROM task_runs)
    GROUP BY workflow, cadence, step_name, interval_start, step
)
SELECT this.workflow, this.cadence, this.step_name, this.interval_start, this.started_at,
    past.done_at AS previous_done_at
FROM intervals AS this LEFT JOIN intervals AS past
    ON (past.workflow, past.cadence, past.step_name) = (this.workflow, this.cadence, this.step_name)
    AND past.interval_start = this.interval_start - this.step
WHERE this.interval_start > this.first_start AND this.started_at IS NOT NULL
    AND (past.done_at IS NULL OR past.done_at > this.started_at)
"""
