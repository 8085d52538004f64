"""DuckDB SQL equivalents of the ``dimensions`` queries."""

from marquee.queries.charts_sql import ENRICHED_CHART
from marquee.queries.common_sql import FILM_DAYS, earliest

_EARLIEST_LABELS = f"{earliest('multi_movie_yn')} AS multi_movie_yn, {earliest('rep_nation_cd')} AS rep_nation_cd"

ROW_LABELS = "SELECT movie_cd, multi_movie_yn, rep_nation_cd FROM chart_raw"

STORED_LABELS = "SELECT movie_cd, multi_movie_yn, rep_nation_cd FROM movie_labels"

DATED_LABELS = f"""
SELECT movie_cd, min(dt) AS first_dt,
    {earliest("multi_movie_yn")} AS multi_movie_yn, min(dt) FILTER (multi_movie_yn IS NOT NULL) AS multi_since,
    {earliest("rep_nation_cd")} AS rep_nation_cd, min(dt) FILTER (rep_nation_cd IS NOT NULL) AS nation_since
FROM chart_raw WHERE movie_cd IS NOT NULL GROUP BY movie_cd
"""

_GAP_FILLED = """(stored.multi_movie_yn IS NULL AND chart.multi_movie_yn IS NOT NULL)
    OR (stored.rep_nation_cd IS NULL AND chart.rep_nation_cd IS NOT NULL)"""

LABELS_WITH_GAPS_FILLED = f"""
SELECT movie_cd, coalesce(stored.multi_movie_yn, chart.multi_movie_yn) AS multi_movie_yn,
    coalesce(stored.rep_nation_cd, chart.rep_nation_cd) AS rep_nation_cd,
    CASE WHEN stored.movie_cd IS NULL THEN 'inserted' WHEN {_GAP_FILLED} THEN 'filled' ELSE 'unchanged' END AS change
FROM movie_labels AS stored FULL JOIN ({DATED_LABELS}) AS chart USING (movie_cd)
"""

LABELS_WITH_LATEST_VALUES = f"""
WITH chart AS (
    SELECT movie_cd,
        first(multi_movie_yn ORDER BY dt DESC, multi_movie_yn) FILTER (multi_movie_yn IS NOT NULL) AS multi_movie_yn,
        first(rep_nation_cd ORDER BY dt DESC, rep_nation_cd) FILTER (rep_nation_cd IS NOT NULL) AS rep_nation_cd
    FROM chart_raw WHERE movie_cd IS NOT NULL GROUP BY movie_cd
)
SELECT movie_cd, coalesce(chart.multi_movie_yn, stored.multi_movie_yn) AS multi_movie_yn,
    coalesce(chart.rep_nation_cd, stored.rep_nation_cd) AS rep_nation_cd,
    CASE WHEN stored.movie_cd IS NULL THEN 'inserted'
        WHEN chart.multi_movie_yn <> stored.multi_movie_yn OR chart.rep_nation_cd <> stored.rep_nation_cd
            THEN 'corrected'
        WHEN {_GAP_FILLED} THEN 'filled' ELSE 'unchanged' END AS change
FROM movie_labels AS stored FULL JOIN chart USING (movie_cd)
"""

LABELS_BEFORE_AND_AFTER = f"""
SELECT *, 1 AS version FROM ({STORED_LABELS}) UNION ALL SELECT * EXCLUDE (change), 2 FROM ({LABELS_WITH_GAPS_FILLED})
"""

ENRICHED_FILMS = f"""
SELECT movie_cd, {_EARLIEST_LABELS} FROM ({ENRICHED_CHART}) WHERE movie_cd IS NOT NULL GROUP BY movie_cd
"""

MONTHLY_VERSION_COUNTS = f"""
WITH months AS (SELECT DISTINCT left(dt, 6) AS month_key FROM chart_raw), versions AS (
    SELECT month_key, movie_cd, {_EARLIEST_LABELS}
    FROM months LEFT JOIN chart_raw ON left(dt, 6) <= month_key AND movie_cd IS NOT NULL GROUP BY month_key, movie_cd
)
SELECT month_key, count(movie_cd) AS films, count(multi_movie_yn) AS multi_known, count(rep_nation_cd) AS nation_known,
    count(*) FILTER (multi_movie_yn = 'Y') AS multi_y, count(*) FILTER (rep_nation_cd = 'K') AS nation_k
FROM versions GROUP BY month_key
"""

LABEL_PERIODS = f"""
WITH film_days AS ({FILM_DAYS}), known AS (
    SELECT * FROM (
        SELECT movie_cd, dt, 'multi_movie_yn' AS label, multi_movie_yn AS label_value FROM film_days
        UNION ALL SELECT movie_cd, dt, 'rep_nation_cd', rep_nation_cd FROM film_days
    ) WHERE label_value IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY movie_cd, label ORDER BY dt)
        - row_number() OVER (PARTITION BY movie_cd, label, label_value ORDER BY dt) AS island
    FROM known
)
SELECT movie_cd, label, min(dt) AS valid_from,
    lead(min(dt)) OVER (PARTITION BY movie_cd, label ORDER BY min(dt)) AS valid_to, label_value, count(*) AS days
FROM islands GROUP BY movie_cd, label, label_value, island
"""

REBUILD_CHANGES = f"""
SELECT movie_cd,
    CASE WHEN stored.movie_cd IS NULL THEN 'inserted' WHEN chart.movie_cd IS NULL THEN 'removed'
        WHEN stored.multi_movie_yn <> coalesce(chart.multi_movie_yn, '')
            OR stored.rep_nation_cd <> coalesce(chart.rep_nation_cd, '') THEN 'corrected'
        WHEN {_GAP_FILLED} THEN 'filled' END AS change,
    stored.multi_movie_yn AS old_multi, stored.rep_nation_cd AS old_nation, chart.multi_movie_yn, chart.rep_nation_cd
FROM movie_labels AS stored FULL JOIN ({DATED_LABELS}) AS chart USING (movie_cd) WHERE change IS NOT NULL
"""
