"""DuckDB SQL equivalents of the ``page_views`` queries."""

from marquee.queries.common_sql import (
    FILM_DAYS_WITH_AUDIENCE,
    PAGE_VIEWS,
    WELL_FORMED_LINE,
)

_DAILY_TITLE_VIEWS = f"""
SELECT dt, dump_hour::DATE AS on_day, title, sum(views)::BIGINT AS views FROM ({PAGE_VIEWS}) GROUP BY ALL
"""

HOUR_AUDIT = f"""
WITH hours AS (SELECT TIMESTAMPTZ '2024-03-01 00:00:00+00' + to_hours(step) AS dump_hour FROM range(744) AS steps(step))
SELECT dump_hour, count(DISTINCT file_name) AS files, count(raw_line) AS lines,
    count(*) FILTER (NOT {WELL_FORMED_LINE}) AS malformed,
    count(raw_line) - count(DISTINCT (file_name, raw_line)) FILTER (raw_line IS NOT NULL) AS repeated,
    coalesce(sum(TRY_CAST(split_part(raw_line, ' ', 3) AS BIGINT)) FILTER ({WELL_FORMED_LINE}), 0)::BIGINT AS views
FROM hours LEFT JOIN wiki_lines USING (dump_hour) GROUP BY dump_hour
"""

TOP_PAGES = f"""
SELECT dt, site, row_number() OVER (PARTITION BY dt, site ORDER BY views DESC, title)::INT AS place, title, views,
    views / nullif(sum(views) OVER (PARTITION BY dt, site), 0) AS share
FROM (SELECT dt, site, title, sum(views)::BIGINT AS views FROM ({PAGE_VIEWS}) GROUP BY ALL) QUALIFY place <= 10
"""

TRENDING_PAGES = f"""
WITH title_days AS ({_DAILY_TITLE_VIEWS}), compared AS (
    SELECT this.dt, this.title, this.views, coalesce(sum(past.views), 0)::BIGINT AS prior_views
    FROM title_days AS this
    LEFT JOIN title_days AS past ON past.title = this.title AND this.on_day - past.on_day BETWEEN 1 AND 7
    WHERE this.on_day >= (SELECT min(dump_hour)::DATE + 7 FROM wiki_lines) GROUP BY ALL
)
SELECT *, 7 * views / nullif(prior_views, 0) AS lift FROM compared WHERE views >= 100 AND 7 * views >= 5 * prior_views
"""

FILM_PAGE_VIEWS = f"""
WITH title_days AS ({_DAILY_TITLE_VIEWS}), films AS (
    SELECT *, replace(trim(movie_nm, ' '), ' ', '_') AS title FROM ({FILM_DAYS_WITH_AUDIENCE}) WHERE dt LIKE '202403%'
)
SELECT films.dt, movie_cd, films.title, audience, coalesce(this.views, 0) AS views,
    coalesce(past.views, 0) AS views_day_before
FROM films
LEFT JOIN title_days AS this ON this.title = films.title AND this.on_day = films.on_day
LEFT JOIN title_days AS past ON past.title = films.title AND past.on_day = films.on_day - 1
"""
