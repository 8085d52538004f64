"""DuckDB SQL equivalents of the ``layouts`` queries."""

from marquee.queries.common_sql import format_seoul_time

NEW_YEARS_DAY = "SELECT * FROM chart_raw WHERE dt = '20240101'"

LABEL_PARTITIONS = """
SELECT dt, multi_movie_yn, rep_nation_cd, count(*) AS row_count, sum(audi_cnt)::BIGINT AS audience
FROM chart_raw GROUP BY ALL
"""

CHART_FROM_PARTITION_PATHS = """
SELECT * REPLACE (
    coalesce('multi_' || multi_movie_yn, 'nation_' || rep_nation_cd, 'all') AS slice_name,
    CASE WHEN multi_movie_yn IS NULL THEN rep_nation_cd END AS rep_nation_cd)
FROM chart_raw
"""

HOUR_PARTITIONS = f"""
SELECT {format_seoul_time("logical_ts", "%Y")} AS year, {format_seoul_time("logical_ts", "%m")} AS month,
    {format_seoul_time("logical_ts", "%d")} AS day, {format_seoul_time("logical_ts", "%H")} AS hour,
    count(*) AS row_count, count(DISTINCT attempt_id) AS attempts,
    min(logical_ts) AS first_ts, max(logical_ts) AS last_ts
FROM task_runs GROUP BY ALL
"""
