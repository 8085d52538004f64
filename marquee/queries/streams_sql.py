"""DuckDB SQL for the final results of the ``streams`` jobs that have no equivalent batch query."""

from marquee.queries.common_sql import (
    FILM_DAYS,
    PAGE_VIEWS,
    earliest,
    format_seoul_time,
)
from marquee.queries.feed_sql import VALIDATED_RESPONSES
from marquee.queries.hourly_sql import (
    CURRENT_RECORDS,
    INFERRED_COLUMN_TYPES,
    LATEST_DELIVERIES,
)
from marquee.queries.runs_sql import SUCCESSFUL_STEPS

RELEASED_DAY_SUMMARIES = f"""
SELECT dt, first_done_at, (SELECT count(*) FROM chart_raw WHERE chart_raw.dt = released.dt) AS row_count,
    count(movie_cd) AS films, coalesce(sum(audience), 0)::BIGINT AS audience
FROM (SELECT dt, min(done_at) AS first_done_at FROM done_markers WHERE dataset = 'merge' GROUP BY dt) AS released
LEFT JOIN ({FILM_DAYS}) USING (dt) GROUP BY dt, first_done_at
"""

LABELS_OF_RELEASED_DAYS = f"""
SELECT movie_cd, coalesce(multi_movie_yn, multi) AS multi_movie_yn, coalesce(rep_nation_cd, nation) AS rep_nation_cd
FROM movie_labels FULL JOIN (
    SELECT movie_cd, {earliest("multi_movie_yn")} AS multi, {earliest("rep_nation_cd")} AS nation FROM chart_raw
    WHERE movie_cd IS NOT NULL AND dt IN (SELECT dt FROM done_markers WHERE dataset = 'merge') GROUP BY movie_cd
) USING (movie_cd)
"""

DAY_READINESS = f"""
SELECT dt, count(DISTINCT url_param)::INT AS slices, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (answered_at IS NULL) AS open_requests,
    count(*) FILTER (NOT usable) AS failed_tries,
    CASE WHEN slices = 5 AND open_requests = 0 THEN max(answered_at) END AS ready_at
FROM (
    SELECT *, min(fetched_at) FILTER (usable) OVER (PARTITION BY request_id) AS answered_at FROM ({VALIDATED_RESPONSES})
) GROUP BY dt
"""

HOUR_TOTALS = f"""
SELECT {format_seoul_time("interval_start")} AS hour_key, count(DISTINCT file_name) AS files, sum(records)::BIGINT AS records,
    sum(rejected)::BIGINT AS rejected, sum(total)::BIGINT AS total
FROM ({LATEST_DELIVERIES}) JOIN ({INFERRED_COLUMN_TYPES}) USING (file_id)
LEFT JOIN (SELECT file_id, sum(value) AS total FROM ({CURRENT_RECORDS}) GROUP BY file_id) USING (file_id)
GROUP BY hour_key
"""

SITE_TOTALS = f"""
SELECT dt, site, count(*) AS lines, sum(views)::BIGINT AS views, sum(bytes)::BIGINT AS bytes,
    max(dump_hour) AS last_hour
FROM ({PAGE_VIEWS}) GROUP BY dt, site
"""

OK_MESSAGES = f"""
SELECT workflow, step_name, hour_key, concat_ws(' ', workflow, step_name, hour_key, 'OK') AS message,
    json_object('content', message)::VARCHAR AS payload
FROM ({SUCCESSFUL_STEPS})
"""
