"""SQL equivalents of the loading jobs."""

from meterwise.columns import MEASURES
from meterwise.plans.inputs_sql import (
    CLEAN,
    DATED,
    PARSED_READINGS,
    expand_template,
    number,
    timestamp,
)

_LINES = r"""
SELECT file_id, line_no, line, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM reading_files
    )
)
WHERE line <> ''
"""

_HEADERS = f"""
SELECT file_id, delimiter, string_split(lower(line), delimiter) AS names
FROM (
    SELECT file_id, line, unnest([';', ',', chr(9), '|']) AS delimiter, unnest(range(4)) AS choice
    FROM ({_LINES})
    WHERE place = 1
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY file_id ORDER BY len(string_split(line, delimiter)) DESC, choice
)
"""

_FIELDS = f"""
SELECT file_id, line_no, names, string_split(line, delimiter) AS fields
FROM ({_LINES}) JOIN ({_HEADERS}) USING (file_id)
WHERE place > 1
"""

_FIELD_TEMPLATE = "fields[list_position(names, '@')]"

_RAW_COLUMNS = f"""
{expand_template(f"nullif({_FIELD_TEMPLATE}, '') AS @_text", ["date", "time"])}, {expand_template(f"nullif({_FIELD_TEMPLATE}, '') AS @")}
"""

CSV_SCAN = f"""
WITH lines AS (SELECT *, string_split(line, ';') AS fields FROM ({_LINES})),
headers AS (SELECT file_id, string_split(lower(line), ';') AS names FROM lines WHERE place = 1)
SELECT file_id, line_no, meter_id, {_RAW_COLUMNS}
FROM lines JOIN headers USING (file_id) JOIN reading_files USING (file_id)
WHERE place > 1 AND list_has_all(names, ['date', 'time']) AND len(fields) <= len(names)
"""

CSV_SCAN_AUTO = f"""
SELECT file_id, line_no, meter_id, {_RAW_COLUMNS}
FROM ({_FIELDS}) JOIN reading_files USING (file_id)
WHERE list_has_all(names, ['date', 'time']) AND len(fields) <= len(names)
"""

FILE_VALIDATION = f"""
WITH tallies AS (
    SELECT file_id, count(*) AS n_data_lines, count_if(len(fields) <> len(names)) AS n_ragged
    FROM ({_FIELDS})
    GROUP BY file_id
)
SELECT file_id, meter_id,
    CASE WHEN names IS NULL THEN 'empty'
        WHEN NOT list_has_all(names, ['date', 'time']) THEN 'no_date_time'
        WHEN list_unique(names) < len(names) THEN 'duplicate_columns'
        ELSE 'ok' END AS status,
    delimiter, coalesce(len(names), 0)::INT AS n_columns,
    coalesce(n_data_lines, 0)::INT AS n_data_lines, coalesce(n_ragged, 0)::INT AS n_ragged
FROM reading_files LEFT JOIN ({_HEADERS}) USING (file_id) LEFT JOIN tallies USING (file_id)
"""

LOAD_CLEAN_FILES = f"""
WITH whole AS (SELECT * FROM ({_FIELDS}) WHERE len(fields) = len(names)),
spoiled AS (
    SELECT file_id, line_no
    FROM (SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS cell FROM whole)
    WHERE name NOT IN ('date', 'time') AND {number("cell")} IS NULL
)
SELECT file_id, line_no, meter_id,
    {timestamp(expand_template(_FIELD_TEMPLATE, ["date"]), expand_template(_FIELD_TEMPLATE, ["time"]))} AS ts,
    {expand_template(number(_FIELD_TEMPLATE) + " AS @")}
FROM whole ANTI JOIN spoiled USING (file_id, line_no) JOIN ({FILE_VALIDATION}) USING (file_id)
WHERE status = 'ok' AND ts IS NOT NULL
"""

EXPORT_MEASURE_SERIES = f"""
SELECT meter_id, measure, ts::DATE AS day, count(*) AS n_readings,
    avg({number("cell")}) AS mean_value
FROM (SELECT file_id, line_no, unnest(names) AS measure, unnest(fields) AS cell FROM ({_FIELDS}))
JOIN ({LOAD_CLEAN_FILES}) USING (file_id, line_no)
WHERE measure NOT IN ('date', 'time')
GROUP BY ALL
"""

IMPORT_EXPORTS = f"""
SELECT row_number() OVER (ORDER BY landed_at, file_id, line_no) AS reading_id, meter_id,
    landed_at AS received_at, {_RAW_COLUMNS}
FROM ({_FIELDS}) JOIN reading_files USING (file_id)
WHERE list_has_all(names, ['date', 'time']) AND len(fields) <= len(names)
    AND list_unique(names) = len(names)
"""

CLEAN_READINGS = CLEAN

DATED_READINGS = DATED

REJECTED_READINGS = f"""
SELECT reading_id, raw.meter_id, date_text, time_text,
    CASE WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN {expand_template("coalesce(raw.@, '') IN ('', '?')", separator=" OR ")} THEN 'missing_measure'
        ELSE 'not_a_number' END AS reason,
    flatten([{expand_template("CASE WHEN parsed.@ IS NULL THEN ['@'] ELSE [] END")}]) AS bad_measures
FROM meter_readings AS raw JOIN ({PARSED_READINGS}) AS parsed USING (reading_id)
WHERE ts IS NULL OR len(bad_measures) > 0
"""

MISSING_VALUE_PROFILE = f"""
WITH cells AS (
    SELECT meter_id, unnest({list(MEASURES)}) AS measure, unnest([{expand_template("@")}]) AS cell
    FROM meter_readings
), kinds AS (
    SELECT meter_id, measure,
        CASE WHEN coalesce(cell, '') = '' THEN 'empty' WHEN cell = '?' THEN 'marked'
            WHEN {number("cell")} IS NULL THEN 'invalid' ELSE 'numeric' END AS kind
    FROM cells
)
SELECT meter_id, measure, count(*) AS n_rows,
    {expand_template("count(*) FILTER (kind = '@') AS n_@", ["empty", "marked", "invalid", "numeric"])},
    avg((kind <> 'numeric')::INT) AS missing_share
FROM kinds
GROUP BY meter_id, measure
"""

CAP_EARLIEST = f"""
SELECT (row_number() OVER (ORDER BY ts, reading_id))::INT AS seq, *
FROM ({CLEAN})
QUALIFY seq <= 50000
"""
