"""DuckDB SQL equivalent of the only ``models`` query whose result can be expressed exactly."""

from marquee.queries.common_sql import earliest

LINKED_CODES = f"""
WITH RECURSIVE coded AS (SELECT * FROM chart_raw WHERE trim(movie_cd, ' ') <> ''),
    signed AS (SELECT DISTINCT movie_cd, open_dt, trim(lower(nfc_normalize(movie_nm)), ' ') AS title FROM coded),
    links AS (
        SELECT DISTINCT one.movie_cd AS source, other.movie_cd AS target
        FROM signed AS one JOIN signed AS other USING (open_dt, title) WHERE title <> ''
    ), reached(movie_cd, other_cd) AS (
        SELECT DISTINCT movie_cd, movie_cd FROM coded
        UNION SELECT movie_cd, target FROM reached JOIN links ON source = other_cd
    ), members AS (SELECT movie_cd, min(other_cd) AS group_cd, count(*) AS codes FROM reached GROUP BY movie_cd)
SELECT movie_cd, group_cd, codes, multi_movie_yn, rep_nation_cd FROM members JOIN (
    SELECT group_cd, {earliest("multi_movie_yn")} AS multi_movie_yn, {earliest("rep_nation_cd")} AS rep_nation_cd
    FROM coded JOIN members USING (movie_cd) GROUP BY group_cd
) USING (group_cd)
"""
