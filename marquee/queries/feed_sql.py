"""DuckDB SQL equivalents of the ``feed`` queries."""

from marquee.queries.common_sql import IN_CHART_YEAR, RAW_COLUMNS


def _typed_field(name: str, sql_type: str, pattern: str = "[+-]?[0-9]+") -> str:
    text_expr = f"trim(json_extract_string(record, '$.{name}'), ' ')"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST({text_expr} AS {sql_type}) END"


VALIDATED_RESPONSES = """
SELECT *, coalesce(http_status = 200 AND json_type(document, '$.result.rows') = 'ARRAY', false) AS usable,
    json_extract(document, '$.result.rows[*]') AS record_list
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM chart_responses)
"""

_SLICE_TAGS = """
    CASE WHEN url_param = '' THEN 'all'
        ELSE replace(replace(url_param, 'multiMovieYn=', 'multi_'), 'repNationCd=', 'nation_') END AS slice_name,
    CASE WHEN url_param LIKE 'multiMovieYn=%' THEN right(url_param, 1) END AS multi_movie_yn,
    CASE WHEN url_param LIKE 'repNationCd=%' THEN right(url_param, 1) END AS rep_nation_cd
"""

_TYPED_FIELDS = f"""
    {_typed_field("rnum", "INT")} AS rnum,
    {_typed_field("rank", "INT")} AS chart_rank,
    {_typed_field("rankInten", "INT")} AS rank_inten,
    json_extract_string(record, '$.movieCd') AS movie_cd,
    json_extract_string(record, '$.movieNm') AS movie_nm,
    {_typed_field("openDt", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}")} AS open_dt,
    {_typed_field("salesAmt", "BIGINT")} AS sales_amt,
    {_typed_field("salesShare", "DOUBLE", "[+-]?[0-9]+([.][0-9]+)?")} AS sales_share,
    {_typed_field("audiCnt", "BIGINT")} AS audi_cnt,
    {_typed_field("scrnCnt", "INT")} AS scrn_cnt
"""

_USABLE_RECORDS = f"SELECT response_id, dt, unnest(record_list) AS record FROM ({VALIDATED_RESPONSES}) WHERE usable"

RESPONSE_TAGS = f"SELECT response_id, dt, {_SLICE_TAGS} FROM chart_responses"

TYPED_RECORDS = f"SELECT response_id, {_TYPED_FIELDS} FROM ({_USABLE_RECORDS})"

LANDED_ROWS = f"""
WITH latest AS (
    SELECT * FROM ({VALIDATED_RESPONSES}) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
), listed AS (
    SELECT request_id, response_id, dt, url_param, unnest(record_list) AS record FROM latest
)
SELECT request_id, response_id, {RAW_COLUMNS} FROM (SELECT *, {_SLICE_TAGS}, {_TYPED_FIELDS} FROM listed)
"""

LANDED_YEAR = f"SELECT {RAW_COLUMNS} FROM ({LANDED_ROWS}) WHERE {IN_CHART_YEAR}"

COMPLETE_DAYS = f"""
SELECT dt FROM ({VALIDATED_RESPONSES}) WHERE {IN_CHART_YEAR} GROUP BY dt
HAVING count(DISTINCT url_param) = 5 AND count(DISTINCT request_id) = count(DISTINCT request_id) FILTER (usable)
"""

REQUEST_OUTCOMES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER in_turn AS tries, first(usable) OVER in_turn AS answered_at_once
    FROM ({VALIDATED_RESPONSES}) WINDOW in_turn AS (PARTITION BY request_id ORDER BY fetched_at, response_id)
)
SELECT request_id, dt, url_param, tries::INT AS tries, response_id, usable AS ok,
    CASE WHEN usable THEN len(record_list)::INT END AS records, CASE WHEN usable THEN body END AS body
FROM numbered WHERE tries = 1 OR (tries = 2 AND NOT answered_at_once)
QUALIFY tries = max(tries) OVER (PARTITION BY request_id)
"""

FIELD_PROFILE = f"""
WITH listed AS (
    SELECT dt, record::MAP(VARCHAR, VARCHAR) AS members, count(*) OVER (PARTITION BY dt) AS day_records
    FROM ({_USABLE_RECORDS})
), members AS (
    SELECT dt, day_records, unnest(map_keys(members)) AS field, unnest(map_values(members)) AS content FROM listed
)
SELECT dt, field, count(*) AS present, count(*) FILTER (content IS NULL OR trim(content, ' ') = '') AS blank,
    day_records - count(*) AS missing,
    field IN ('rnum', 'rank', 'rankInten', 'movieCd', 'movieNm', 'openDt', 'salesAmt', 'salesShare', 'audiCnt',
        'scrnCnt') AS expected
FROM members GROUP BY dt, field, day_records
"""

RELOAD_CHANGES = f"""
WITH stored AS (SELECT dt, movie_cd, max(audi_cnt) AS old_audience FROM chart_raw GROUP BY ALL),
    fetched AS (SELECT dt, movie_cd, max(audi_cnt) AS new_audience FROM ({LANDED_YEAR}) GROUP BY ALL)
SELECT * FROM (
    SELECT dt, movie_cd,
        CASE WHEN stored.dt IS NULL THEN 'added' WHEN fetched.dt IS NULL THEN 'removed'
            WHEN old_audience IS DISTINCT FROM new_audience THEN 'revised' END AS change,
        old_audience, new_audience
    FROM stored FULL JOIN fetched USING (dt, movie_cd)
) WHERE change IS NOT NULL AND movie_cd IS NOT NULL AND dt IN ({COMPLETE_DAYS})
"""

SLICES_AFTER_RELOAD = f"""
SELECT dt, slice_name, count(*) AS row_count, sum(audi_cnt)::BIGINT AS audience, reloaded FROM (
    SELECT dt, slice_name, audi_cnt, false AS reloaded FROM chart_raw WHERE dt NOT IN ({COMPLETE_DAYS})
    UNION ALL
    SELECT dt, slice_name, audi_cnt, true FROM ({LANDED_YEAR}) WHERE dt IN ({COMPLETE_DAYS})
) GROUP BY ALL
"""
