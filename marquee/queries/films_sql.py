"""DuckDB SQL equivalents of the ``films`` queries."""

from marquee.queries.common_sql import FILM_DAYS, FILM_DAYS_WITH_AUDIENCE, average_rank
from marquee.queries.dimensions_sql import LABELS_WITH_GAPS_FILLED

DAILY_RANKS = f"""
SELECT dt, movie_cd, audience, {average_rank("dt", "audience")} AS rank_average,
    if(audience IS NULL, NULL, rank() OVER by_audience)::INT AS rank_min,
    if(audience IS NULL, NULL, dense_rank() OVER by_audience)::INT AS rank_dense,
    if(audience IS NULL, NULL, row_number() OVER by_audience_and_code)::INT AS rank_ordinal
FROM ({FILM_DAYS})
WINDOW by_audience AS (PARTITION BY dt ORDER BY audience DESC NULLS LAST),
    by_audience_and_code AS (PARTITION BY dt ORDER BY audience DESC NULLS LAST, movie_cd)
"""

WEEKLY_RANKS = f"""
WITH weeks AS (
    SELECT date_trunc('week', on_day)::DATE AS week_start, movie_cd, count(*)::INT AS days,
        sum(audience)::BIGINT AS audience
    FROM ({FILM_DAYS_WITH_AUDIENCE}) GROUP BY ALL
), ranked AS (SELECT *, {average_rank("week_start", "audience")} AS chart_rank FROM weeks)
SELECT this.*, past.chart_rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS past ON past.movie_cd = this.movie_cd AND past.week_start = this.week_start - 7
"""

RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *, {average_rank("dt", "audience")} AS chart_rank, min(dt) OVER (PARTITION BY movie_cd) AS first_dt,
        100 * sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY dt), 0) AS sales_share
    FROM ({FILM_DAYS_WITH_AUDIENCE})
)
SELECT this.dt, this.movie_cd, this.audience, this.chart_rank, past.chart_rank - this.chart_rank AS rank_inten,
    CASE WHEN this.dt = this.first_dt THEN 'new' WHEN past.dt IS NOT NULL THEN 'held' ELSE 'back' END AS entry,
    this.sales_share
FROM ranked AS this LEFT JOIN ranked AS past ON past.movie_cd = this.movie_cd AND past.on_day = this.on_day - 1
"""

TOP_FILMS_BY_SEGMENT = f"""
WITH labelled AS (
    SELECT dt, movie_cd, movie_nm, audience,
        coalesce(film_days.multi_movie_yn, movie_labels.multi_movie_yn, 'unknown') AS multi_movie_yn,
        coalesce(film_days.rep_nation_cd, movie_labels.rep_nation_cd, 'unknown') AS rep_nation_cd
    FROM ({FILM_DAYS_WITH_AUDIENCE}) AS film_days LEFT JOIN movie_labels USING (movie_cd)
)
SELECT dt, multi_movie_yn, rep_nation_cd,
    row_number() OVER (PARTITION BY dt, multi_movie_yn, rep_nation_cd ORDER BY audience DESC, movie_cd)::INT AS place,
    movie_cd, movie_nm, audience
FROM labelled QUALIFY place <= 10
"""

MARKET_SHARES = f"""
WITH labelled AS (
    SELECT left(dt, 6) AS month_key, movie_cd, audience,
        sum(audience) OVER (PARTITION BY left(dt, 6)) AS month_audience,
        coalesce(labels.multi_movie_yn, 'unknown') AS multi, coalesce(labels.rep_nation_cd, 'unknown') AS nation
    FROM ({FILM_DAYS_WITH_AUDIENCE}) JOIN ({LABELS_WITH_GAPS_FILLED}) AS labels USING (movie_cd)
)
SELECT month_key, coalesce(multi, 'all') AS multi_movie_yn, coalesce(nation, 'all') AS rep_nation_cd,
    count(DISTINCT movie_cd) AS films, sum(audience)::BIGINT AS audience,
    sum(audience)::DOUBLE / nullif(max(month_audience), 0) AS share
FROM labelled GROUP BY month_key, CUBE (multi, nation)
"""

RUN_SUMMARIES = f"""
SELECT movie_cd, first(movie_nm ORDER BY dt DESC) FILTER (movie_nm IS NOT NULL) AS movie_nm,
    min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INT AS days, sum(audience)::BIGINT AS audience,
    max(audience) AS peak_audience, first(dt ORDER BY audience DESC, dt) AS peak_dt,
    (sum(audience) FILTER (on_day <= first_day + 6))::BIGINT AS first_week_audience, max(screens) AS most_screens
FROM (SELECT *, min(on_day) OVER (PARTITION BY movie_cd) AS first_day FROM ({FILM_DAYS_WITH_AUDIENCE}))
GROUP BY movie_cd
"""

RUNNING_TOTALS = f"""
WITH film_days AS ({FILM_DAYS_WITH_AUDIENCE})
SELECT this.dt, this.movie_cd, this.audience, sum(past.audience)::BIGINT AS audience_to_date,
    (sum(past.audience) FILTER (past.on_day > this.on_day - 7))::BIGINT AS audience_7_days,
    this.audience - max(past.audience) FILTER (past.on_day = this.on_day - 7) AS week_change
FROM film_days AS this JOIN film_days AS past ON past.movie_cd = this.movie_cd AND past.dt <= this.dt
GROUP BY this.dt, this.movie_cd, this.audience
"""

STREAKS = f"""
WITH chart_days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT DISTINCT dt FROM chart_raw)),
    islands AS (
        SELECT *, number - row_number() OVER (PARTITION BY movie_cd ORDER BY dt) AS island
        FROM ({FILM_DAYS_WITH_AUDIENCE}) JOIN chart_days USING (dt)
    )
SELECT movie_cd, row_number() OVER in_order::INT AS streak_no, min(dt) AS first_dt, max(dt) AS last_dt,
    count(*)::INT AS days, sum(audience)::BIGINT AS audience,
    (min(number) - lag(max(number)) OVER in_order - 1)::INT AS days_away
FROM islands GROUP BY movie_cd, island WINDOW in_order AS (PARTITION BY movie_cd ORDER BY island)
"""

COHORT_RETENTION = f"""
WITH openings AS (SELECT movie_cd, min(open_dt) AS opening FROM chart_raw GROUP BY movie_cd), weeks AS (
    SELECT strftime(opening, '%Y%m') AS cohort, ((on_day - opening) // 7)::INT AS week_no,
        count(DISTINCT movie_cd) AS films, sum(audience)::BIGINT AS audience
    FROM ({FILM_DAYS_WITH_AUDIENCE}) JOIN openings USING (movie_cd)
    WHERE on_day >= opening AND opening >= (SELECT strptime(min(dt), '%Y%m%d') FROM chart_raw) GROUP BY ALL
)
SELECT weeks.*, CASE WHEN opening_week.audience > 0 THEN weeks.audience / opening_week.audience END AS retention
FROM weeks LEFT JOIN weeks AS opening_week ON opening_week.cohort = weeks.cohort AND opening_week.week_no = 0
"""

DECAY_FITS = f"""
SELECT movie_cd, count(*)::INT AS days, exp(regr_intercept(y, x)) AS start_audience,
    exp(regr_slope(y, x)) AS daily_retention
FROM (
    SELECT movie_cd, on_day - min(on_day) OVER (PARTITION BY movie_cd) AS x, ln(audience) AS y
    FROM ({FILM_DAYS}) WHERE audience > 0
) GROUP BY movie_cd HAVING count(*) >= 3
"""

AUDIENCE_CONCENTRATION = """
SELECT dt, slice_name, count(*) AS row_count, sum(audi_cnt)::BIGINT AS audience, median(audi_cnt) AS median_audience,
    count(*) FILTER (2 * (running - audi_cnt) < total) AS rows_for_half, max(audi_cnt) / sum(audi_cnt) AS top_share
FROM (
    SELECT dt, slice_name, audi_cnt, sum(audi_cnt) OVER (PARTITION BY dt, slice_name) AS total,
        sum(audi_cnt) OVER (PARTITION BY dt, slice_name ORDER BY audi_cnt DESC ROWS UNBOUNDED PRECEDING) AS running
    FROM chart_raw WHERE audi_cnt > 0
) GROUP BY dt, slice_name
"""
