"""DuckDB SQL fragments shared by the reference queries. All statements assume the session time zone is UTC."""

IN_CHART_YEAR = "dt BETWEEN '20240101' AND '20241231'"

RAW_COLUMNS = """dt, slice_name, movie_cd, movie_nm, open_dt, rnum, chart_rank, rank_inten, sales_share,
    audi_cnt, sales_amt, scrn_cnt, multi_movie_yn, rep_nation_cd"""

FILM_DAYS = """
SELECT dt, strptime(dt, '%Y%m%d')::DATE AS on_day, movie_cd, max(audi_cnt) AS audience, max(sales_amt) AS sales,
    max(scrn_cnt) AS screens, min(movie_nm) AS movie_nm,
    min(multi_movie_yn) AS multi_movie_yn, min(rep_nation_cd) AS rep_nation_cd
FROM chart_raw WHERE movie_cd IS NOT NULL GROUP BY dt, movie_cd
"""

FILM_DAYS_WITH_AUDIENCE = f"SELECT * FROM ({FILM_DAYS}) WHERE audience IS NOT NULL"

WELL_FORMED_LINE = "regexp_full_match(raw_line, '[^ ]+ [^ ]+ [0-9]{1,12} [0-9]{1,12}')"

PAGE_VIEWS = f"""
SELECT strftime(dump_hour, '%Y%m%d') AS dt, dump_hour,
    split_part(raw_line, ' ', 1) AS site, split_part(raw_line, ' ', 2) AS title,
    TRY_CAST(split_part(raw_line, ' ', 3) AS BIGINT) AS views, TRY_CAST(split_part(raw_line, ' ', 4) AS BIGINT) AS bytes
FROM wiki_lines WHERE {WELL_FORMED_LINE}
"""


def earliest(label: str) -> str:
    """Return an aggregate expression for the earliest non-null ``label``, breaking ties by smallest value."""
    return f"first({label} ORDER BY dt, {label}) FILTER ({label} IS NOT NULL)"


def average_rank(period: str, measure: str) -> str:
    """Return a window expression for descending rank, where ties get their average position, rounded down."""
    return f"""CASE WHEN {measure} IS NOT NULL THEN (
        rank() OVER (PARTITION BY {period} ORDER BY {measure} DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY {period}, {measure}) - 1) // 2)::INT END"""


def format_seoul_time(timestamp: str, pattern: str = "%Y%m%d%H") -> str:
    """Return SQL that formats ``timestamp`` in Seoul time, as an hour key by default."""
    return f"strftime(timezone('Asia/Seoul', {timestamp}), '{pattern}')"


def next_day_at(utc_time: str) -> str:
    """Return SQL for the timestamp at ``utc_time`` (``HH:MM``) on the day after ``dt``."""
    return f"timezone('UTC', strptime(dt || ' {utc_time}', '%Y%m%d %H:%M') + INTERVAL 1 DAY)"


def schedule_interval(timestamp: str, cadence: str) -> str:
    """Return SQL for the ``interval_start`` and ``step`` columns of the schedule interval containing ``timestamp``."""
    return f"""
    if({cadence} = 'daily', date_trunc('day', {timestamp} - INTERVAL 610 MINUTE) + INTERVAL 610 MINUTE,
        date_trunc('hour', {timestamp})) AS interval_start,
    if({cadence} = 'daily', INTERVAL 24 HOUR, INTERVAL 1 HOUR) AS step
    """
