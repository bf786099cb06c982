"""SQL equivalents of the prepared inputs, shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

from meterwise.columns import MEASURES


def expand_template(
    template: str, columns: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Substitute each column name for ``@`` in ``template`` and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def number(column: str) -> str:
    """Build a SQL expression that parses a string column as a finite double, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST({column} AS DOUBLE))
        THEN TRY_CAST({column} AS DOUBLE) END"""


def timestamp(date_col: str, time_col: str) -> str:
    """Build a SQL expression that parses date and time as a timestamp, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({date_col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            AND NOT ends_with({date_col}, '0000')
            AND regexp_full_match({time_col}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        THEN try_strptime({date_col} || ' ' || {time_col}, '%d/%m/%Y %H:%M:%S') END"""


PARSED_READINGS = f"""
SELECT reading_id, meter_id, received_at, {timestamp("date_text", "time_text")} AS ts,
    {expand_template(number("@") + " AS @")}
FROM meter_readings
"""

CLEAN_WITH_RECEIVED_AT = f"""
SELECT * FROM ({PARSED_READINGS}) WHERE ts IS NOT NULL AND {expand_template("@ IS NOT NULL", separator=" AND ")}
"""

CLEAN = f"SELECT * EXCLUDE (received_at) FROM ({CLEAN_WITH_RECEIVED_AT})"

DATED = f"""
SELECT * EXCLUDE (received_at), hour(ts)::INT AS hour, day(ts)::INT AS day,
    month(ts)::INT AS month, (isodow(ts) - 1)::INT AS weekday
FROM ({PARSED_READINGS})
WHERE ts IS NOT NULL
"""

DAILY_SERIES = f"""
SELECT meter_id, ts::DATE AS day, count(*) AS n_readings, avg(global_active_power) AS mean_power
FROM ({CLEAN})
GROUP BY ALL
"""

FEED_ARRAYS = """
SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.response.data') END AS data
FROM demand_responses
"""

FEED = f"""
WITH items AS (
    SELECT response_id, fetched_at, unnest(elements) AS item,
        generate_subscripts(elements, 1) - 1 AS item_no
    FROM (SELECT *, json_extract(data, '$[*]') AS elements FROM ({FEED_ARRAYS}))
    WHERE status_code = 200
), cells AS (
    SELECT *, item ->> 'period' AS day, item ->> 'value' AS amount FROM items
)
SELECT response_id, item_no::INT AS item_no, fetched_at, item ->> 'respondent' AS respondent,
    try_strptime(day, '%Y-%m-%d') AS period, {number("amount")} AS demand
FROM cells
WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND period IS NOT NULL
"""
