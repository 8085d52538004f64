"""DuckDB reference SQL for the queries in ``charts``."""

from marquee.queries.common_sql import (
    FILM_DAYS,
    IN_CHART_YEAR,
    RAW_COLUMNS,
    average_rank,
    earliest,
    next_day_at,
)
from marquee.queries.feed_sql import COMPLETE_DAYS, LANDED_YEAR

_COMMON_COLUMNS = "dt, movie_cd, movie_nm, open_dt, audi_cnt, sales_amt, scrn_cnt, multi_movie_yn, rep_nation_cd"


def _shared(raw_table: str) -> str:
    return f"""
    SELECT listed.* REPLACE (
        coalesce(listed.multi_movie_yn, known.multi) AS multi_movie_yn,
        coalesce(listed.rep_nation_cd, known.nation) AS rep_nation_cd)
    FROM {raw_table} AS listed LEFT JOIN (
        SELECT dt, movie_cd, min(multi_movie_yn) AS multi, min(rep_nation_cd) AS nation FROM {raw_table} GROUP BY ALL
    ) AS known ON listed.dt = known.dt AND listed.movie_cd = known.movie_cd
    """


def _merge_sql(raw_table: str) -> str:
    rank = average_rank("dt", "audi_cnt")
    deduplicated = f"SELECT DISTINCT {_COMMON_COLUMNS} FROM ({_shared(raw_table)})"
    return f"SELECT *, {rank} AS rnum, {rank} AS chart_rank FROM ({deduplicated})"


def _enrich_sql(chart_table: str) -> str:
    filled_labels = ", ".join(f"""coalesce(today.{label}, stored.{label}, (
            SELECT {earliest(label)} FROM {chart_table} AS past WHERE past.movie_cd = today.movie_cd AND past.dt <= today.dt
        )) AS {label}""" for label in ("multi_movie_yn", "rep_nation_cd"))
    return f"""
    SELECT today.* REPLACE ({filled_labels})
    FROM {chart_table} AS today LEFT JOIN movie_labels AS stored ON today.movie_cd = stored.movie_cd
    """


WITHOUT_SLICE_COLUMNS = f"SELECT {_COMMON_COLUMNS} FROM chart_raw"

DISTINCT_LISTINGS = f"SELECT DISTINCT {_COMMON_COLUMNS} FROM chart_raw"

SHARED_LABELS = _shared("chart_raw")

MERGED_CHART = _merge_sql("chart_raw")

MERGED_COMPLETE_DAYS = f"""
WITH landed AS (SELECT * FROM ({LANDED_YEAR}) WHERE dt IN ({COMPLETE_DAYS})) {_merge_sql("landed")}
"""

ENRICHED_CHART = f"""
WITH released AS (
    SELECT * FROM ({MERGED_CHART})
    WHERE {IN_CHART_YEAR} AND dt IN (SELECT dt FROM done_markers WHERE dataset = 'merge')
) {_enrich_sql("released")}
"""

ENRICHED_COMPLETE_DAYS = (
    f"WITH merged AS ({MERGED_COMPLETE_DAYS}) {_enrich_sql('merged')}"
)

ENRICHED_AFTER_RELOAD = f"""
WITH current AS (
    SELECT {RAW_COLUMNS} FROM chart_raw WHERE dt NOT IN ({COMPLETE_DAYS})
    UNION ALL
    SELECT * FROM ({LANDED_YEAR}) WHERE dt IN ({COMPLETE_DAYS})
), merged AS ({_merge_sql("current")})
SELECT *, dt IN ({COMPLETE_DAYS}) AS reloaded FROM ({_enrich_sql("merged")})
"""

BACKFILL_AUDIT = f"""
WITH merged AS ({MERGED_COMPLETE_DAYS}), enriched AS ({_enrich_sql("merged")}),
    debuts AS (SELECT min(dt) AS dt FROM enriched WHERE movie_cd IS NOT NULL GROUP BY movie_cd)
SELECT dt, dt IN ({COMPLETE_DAYS}) AS complete,
    (SELECT count(*) FROM ({LANDED_YEAR}) AS raw WHERE raw.dt = asked.dt) AS raw_rows,
    (SELECT count(*) FROM merged WHERE merged.dt = asked.dt) AS merged_rows,
    (SELECT count(*) FROM enriched WHERE enriched.dt = asked.dt) AS enriched_rows,
    (SELECT count(*) FROM enriched
        WHERE enriched.dt = asked.dt AND (multi_movie_yn IS NULL OR rep_nation_cd IS NULL)) AS unlabelled_rows,
    (SELECT count(*) FROM debuts WHERE debuts.dt = asked.dt) AS new_films
FROM (SELECT DISTINCT dt FROM chart_responses WHERE {IN_CHART_YEAR}) AS asked
"""

LATE_DAY_CHANGES = f"""
WITH arrivals AS (
    SELECT dt, min(done_at) > {next_day_at("11:10")} AS late FROM done_markers WHERE dataset = 'merge' GROUP BY dt
), counted AS (SELECT * FROM ({FILM_DAYS}) JOIN arrivals USING (dt)),
    punctual AS (SELECT * FROM counted WHERE NOT late),
    former AS ({_enrich_sql("punctual")}), repaired AS ({_enrich_sql("counted")})
SELECT dt, movie_cd, CASE WHEN repaired.late THEN 'added' ELSE 'restated' END AS change,
    former.multi_movie_yn AS old_multi, former.rep_nation_cd AS old_nation,
    repaired.multi_movie_yn, repaired.rep_nation_cd
FROM repaired LEFT JOIN former USING (dt, movie_cd)
WHERE repaired.late OR former.multi_movie_yn IS DISTINCT FROM repaired.multi_movie_yn
    OR former.rep_nation_cd IS DISTINCT FROM repaired.rep_nation_cd
"""

LABELS_FROM_DIMENSION = """
SELECT dt, slice_name, chart.movie_cd, audi_cnt,
    coalesce(chart.multi_movie_yn, stored.multi_movie_yn) AS multi_movie_yn,
    coalesce(chart.rep_nation_cd, stored.rep_nation_cd) AS rep_nation_cd,
    coalesce(stored.multi_movie_yn, chart.multi_movie_yn) AS multi_by_dimension,
    coalesce(stored.rep_nation_cd, chart.rep_nation_cd) AS nation_by_dimension
FROM chart_raw AS chart LEFT JOIN movie_labels AS stored ON chart.movie_cd = stored.movie_cd
"""

LABELS_AS_OF = f"""
WITH film_days AS ({FILM_DAYS}), origins AS (
    SELECT dt, movie_cd,
        if(multi_movie_yn IS NOT NULL, dt, min(dt) FILTER (multi_movie_yn IS NOT NULL) OVER so_far) AS multi_from,
        if(rep_nation_cd IS NOT NULL, dt, min(dt) FILTER (rep_nation_cd IS NOT NULL) OVER so_far) AS nation_from
    FROM film_days WINDOW so_far AS (PARTITION BY movie_cd ORDER BY dt)
)
SELECT origins.dt, origins.movie_cd, multi.multi_movie_yn, multi_from, nation.rep_nation_cd, nation_from
FROM origins
LEFT JOIN film_days AS multi ON multi.movie_cd = origins.movie_cd AND multi.dt = multi_from
LEFT JOIN film_days AS nation ON nation.movie_cd = origins.movie_cd AND nation.dt = nation_from
"""

FILTERED_FILM_DAYS = f"""
SELECT * FROM (
    SELECT unnest(['all', 'multi_' || multi_movie_yn, 'nation_' || rep_nation_cd]) AS filter_name,
        dt, movie_cd, audience AS audi_cnt, multi_movie_yn, rep_nation_cd
    FROM ({FILM_DAYS})
) WHERE filter_name IN ('all', 'multi_Y', 'multi_N', 'nation_K', 'nation_F')
"""
