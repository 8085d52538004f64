"""DuckDB SQL equivalents of the ``quality`` queries."""

from marquee.queries.common_sql import next_day_at

_LABELS = ("multi_movie_yn", "rep_nation_cd")

QUARANTINED_ROWS = """
SELECT * FROM (
    SELECT dt, slice_name, movie_cd, audi_cnt, sales_amt,
        CASE WHEN coalesce(trim(movie_cd, ' '), '') = '' THEN 'no_code'
            WHEN NOT regexp_full_match(movie_cd, '[0-9A-Z]{8}') THEN 'bad_code'
            WHEN audi_cnt IS NULL THEN 'no_audience'
            WHEN audi_cnt < 0 OR sales_amt < 0 THEN 'negative'
            WHEN multi_movie_yn IS DISTINCT FROM if(slice_name LIKE 'multi%', right(slice_name, 1), NULL)
                OR rep_nation_cd IS DISTINCT FROM if(slice_name LIKE 'nation%', right(slice_name, 1), NULL)
                THEN 'label_mismatch' END AS reason
    FROM chart_raw
) WHERE reason IS NOT NULL
"""

DUPLICATES_PER_DAY = """
SELECT dt, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, max(copies) AS most_copies,
    sum(audi_cnt)::BIGINT AS audience_after, count(*) < sum(copies) AS rewritten
FROM (SELECT *, count(*) AS copies FROM chart_raw GROUP BY ALL) GROUP BY dt
"""

DAYS_TO_LOAD = f"""
WITH calendar AS (SELECT strftime(DATE '2024-01-01' + step::INT, '%Y%m%d') AS dt FROM range(366) AS steps(step))
SELECT dt, count(slice_name) AS row_count, count(DISTINCT slice_name)::INT AS slices,
    CASE WHEN row_count = 0 THEN 'load' WHEN slices < 5 THEN 'reload' ELSE 'keep' END AS action,
    {next_day_at("10:10")} AS due_at
FROM calendar LEFT JOIN chart_raw USING (dt) GROUP BY dt
"""

DAY_STATUS = f"""
WITH marked AS (
    SELECT dt, max(done_at) FILTER (dataset = 'merge') AS merged_at,
        max(done_at) FILTER (dataset = 'enrich') AS enriched_at,
        bool_or(dataset = 'merge' AND done_at <= {next_day_at("11:10")}) AS punctual
    FROM done_markers GROUP BY dt
), stored AS (SELECT dt, count(*) AS row_count FROM chart_raw GROUP BY dt)
SELECT dt,
    CASE WHEN merged_at IS NULL THEN 'waiting' WHEN enriched_at IS NULL THEN 'pending'
        WHEN enriched_at < merged_at THEN 'stale' ELSE 'done' END AS status,
    merged_at, enriched_at, if(status = 'waiting', 0, coalesce(row_count, 0)) AS visible_rows,
    if(status = 'waiting', coalesce(row_count, 0), 0) AS held_rows, NOT coalesce(punctual, false) AS timed_out
FROM marked FULL JOIN stored USING (dt)
"""

VOLUME_CHECKS = """
WITH counts AS (SELECT strptime(dt, '%Y%m%d') AS on_day, slice_name, count(*) AS n FROM chart_raw GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(on_day) + INTERVAL 28 DAY, max(on_day), INTERVAL 1 DAY)) AS today FROM counts
    ), looks AS (
        SELECT today, slice_name, weeks, today - to_days(7 * weeks::INT) AS on_day
        FROM calendar, (SELECT DISTINCT slice_name FROM counts), range(5) AS back(weeks)
    )
SELECT strftime(today, '%Y%m%d') AS dt, slice_name, max(coalesce(n, 0)) FILTER (weeks = 0) AS row_count,
    median(coalesce(n, 0)) FILTER (weeks > 0) AS usual,
    CASE WHEN row_count < usual / 2 THEN 'low' WHEN row_count > usual * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM looks LEFT JOIN counts USING (on_day, slice_name) GROUP BY today, slice_name
"""

SLICE_MISMATCHES = """
SELECT dt, count(*) AS films, count(*) FILTER (NOT list_contains(seen, 'all')) AS not_in_all,
    count(*) FILTER (NOT list_has_any(seen, ['multi_Y', 'multi_N'])) AS no_multi,
    count(*) FILTER (list_has_all(seen, ['multi_Y', 'multi_N'])) AS both_multi,
    count(*) FILTER (NOT list_has_any(seen, ['nation_K', 'nation_F'])) AS no_nation,
    count(*) FILTER (list_has_all(seen, ['nation_K', 'nation_F'])) AS both_nation,
    count(*) FILTER (counts > 1) AS count_differs
FROM (
    SELECT dt, list(DISTINCT slice_name) AS seen, count(DISTINCT audi_cnt) AS counts
    FROM chart_raw WHERE movie_cd IS NOT NULL GROUP BY dt, movie_cd
) GROUP BY dt
"""

_LABEL_OBSERVATIONS = " UNION ALL ".join(
    f"SELECT movie_cd, '{label}' AS label, {label} AS label_value, {dt_expr} AS dt FROM {table}"
    for label in _LABELS
    for table, dt_expr in (("chart_raw", "dt"), ("movie_labels", "NULL"))
)

CONFLICTING_LABELS = f"""
SELECT movie_cd, label, label_value, count(DISTINCT dt) AS days, min(dt) AS first_dt, max(dt) AS last_dt,
    count(*) > count(dt) AS stored
FROM ({_LABEL_OBSERVATIONS}) WHERE movie_cd IS NOT NULL AND label_value IS NOT NULL
GROUP BY movie_cd, label, label_value QUALIFY count(*) OVER (PARTITION BY movie_cd, label) > 1
"""

_ROW_SOURCES = " UNION ALL ".join(
    f"""SELECT dt, '{label}' AS label,
        CASE WHEN chart.{label} IS NOT NULL THEN 'own' WHEN movie_cd IS NULL THEN 'unfilled'
            WHEN count(chart.{label}) OVER (PARTITION BY movie_cd, dt) > 0 THEN 'same_day'
            WHEN movie_labels.{label} IS NOT NULL THEN 'stored'
            WHEN min(dt) FILTER (chart.{label} IS NOT NULL) OVER (PARTITION BY movie_cd) < dt THEN 'earlier_day'
            ELSE 'unfilled' END AS source
    FROM chart_raw AS chart LEFT JOIN movie_labels USING (movie_cd)"""
    for label in _LABELS
)

LABEL_SOURCES = f"""
SELECT dt, label, count(*) AS row_count, count(*) FILTER (source = 'own') AS own,
    count(*) FILTER (source = 'same_day') AS same_day, count(*) FILTER (source = 'stored') AS stored,
    count(*) FILTER (source = 'earlier_day') AS earlier_day, count(*) FILTER (source = 'unfilled') AS unfilled
FROM ({_ROW_SOURCES}) GROUP BY dt, label
"""
