"""DuckDB SQL equivalents of the ``hourly`` queries."""

from marquee.queries.common_sql import format_seoul_time

_INTEGER_PATTERN = "-?[0-9]{1,18}"

LATEST_DELIVERIES = """
SELECT * FROM hourly_files
QUALIFY row_number() OVER (PARTITION BY interval_start, file_name ORDER BY arrived_at DESC, file_id DESC) = 1
"""

# Splitting CSV text on quotes puts quoted segments at even (1-based) indexes. Delimiters in the unquoted segments are
# replaced with control characters, which are then used to split records and fields.
SPLIT_RECORDS = r"""
WITH marked AS (
    SELECT file_id, interval_start, array_to_string(list_transform(string_split(csv_text, '"'), lambda part, place:
        if(place % 2 = 0, part, replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)))), '"') AS content
    FROM hourly_files
), lines AS (
    SELECT file_id, interval_start, unnest(string_split(content, chr(30))) AS line,
        generate_subscripts(string_split(content, chr(30)), 1) AS line_no
    FROM marked
)
SELECT file_id, interval_start, line_no, list_transform(string_split(line, chr(31)), lambda field:
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM lines WHERE line_no > 1 AND line <> ''
"""

ACCEPTED_RECORDS = f"""
SELECT file_id, interval_start,
    CASE WHEN regexp_full_match(fields[1], '{_INTEGER_PATTERN}') THEN TRY_CAST(fields[1] AS BIGINT) END AS id,
    fields[2] AS name,
    CASE WHEN regexp_full_match(fields[3], '{_INTEGER_PATTERN}') THEN TRY_CAST(fields[3] AS BIGINT) END AS value, line_no
FROM ({SPLIT_RECORDS}) WHERE len(fields) = 3
"""

NUMBERED_RECORDS = f"SELECT * FROM ({ACCEPTED_RECORDS}) WHERE file_id IN (SELECT file_id FROM ({LATEST_DELIVERIES}))"

CURRENT_RECORDS = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_RECORDS})"

_COLUMN_TYPES = ", ".join(
    f"""CASE WHEN count(accepted[{index}]) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(accepted[{index}], '{_INTEGER_PATTERN}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(accepted[{index}], '{_INTEGER_PATTERN}([.][0-9]+)?')) THEN 'double'
        ELSE 'string' END AS {column}_type"""
    for index, column in enumerate(("id", "name", "value"), start=1)
)

INFERRED_COLUMN_TYPES = f"""
SELECT file_id, count(accepted) AS records, count(fields) - count(accepted) AS rejected, {_COLUMN_TYPES}
FROM hourly_files
LEFT JOIN (SELECT *, CASE WHEN len(fields) = 3 THEN fields END AS accepted FROM ({SPLIT_RECORDS})) USING (file_id)
GROUP BY file_id
"""

NAME_TOTALS = f"""
SELECT {format_seoul_time("interval_start")} AS hour_key, name, count(*) AS records, sum(value)::BIGINT AS total
FROM ({CURRENT_RECORDS}) GROUP BY ALL
"""

PERIOD_TOTALS = f"WITH current_records AS ({CURRENT_RECORDS}) " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {format_seoul_time("interval_start", pattern)} AS period_key, {all_names} AS all_names,
        {name} AS name, count(*) AS records, count(DISTINCT interval_start) AS hours, sum(value)::BIGINT AS total,
        min(value) AS lowest, max(value) AS highest, avg(value) AS mean
    FROM current_records GROUP BY ALL"""
    for grain, pattern in (("day", "%Y%m%d"), ("month", "%Y%m"))
    for all_names, name in (("false", "name"), ("true", "NULL::VARCHAR"))
)

LATEST_VALUES = f"""
SELECT id, name, value, interval_start, file_id,
    min(interval_start) OVER (PARTITION BY id) AS first_interval, count(*) OVER (PARTITION BY id) AS records
FROM ({NUMBERED_RECORDS}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY interval_start DESC, file_id DESC, line_no DESC) = 1
"""
