"""SQL equivalents of the demand and weather jobs."""

from meterwise.columns import WEATHER_MEASURES
from meterwise.plans.incremental_sql import DEMAND_FEED_UPSERT
from meterwise.plans.inputs_sql import (
    DAILY_SERIES,
    DATED,
    FEED,
    FEED_ARRAYS,
    expand_template,
)

_REQUEST_FILTER = "respondent = 'NYIS' AND period BETWEEN '2023-01-01' AND '2023-12-31'"

_CORRELATION_AGGREGATES = """
count(value)::INT AS n_days,
CASE WHEN max(value) - min(value) >= 1e-9
    AND max(mean_power) FILTER (value IS NOT NULL)
        - min(mean_power) FILTER (value IS NOT NULL) >= 1e-9
THEN corr(mean_power, value) END AS r
"""

DEMAND_FEED = FEED

DEMAND_FEED_PROBLEMS = f"""
WITH kept AS (SELECT response_id, count(*) AS n_kept FROM ({FEED}) GROUP BY response_id),
judged AS (
    SELECT *, CASE WHEN status_code = 200 AND json_type(data) = 'ARRAY'
        THEN json_array_length(data) - coalesce(n_kept, 0) END AS n_dropped
    FROM ({FEED_ARRAYS}) LEFT JOIN kept USING (response_id)
)
SELECT response_id, fetched_at, status_code,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed_request'
        WHEN n_dropped IS NULL THEN 'malformed_payload'
        WHEN n_dropped > 0 THEN 'invalid_periods' END AS problem,
    coalesce(n_dropped, 0)::INT AS n_invalid_periods
FROM judged
WHERE problem IS NOT NULL
"""

DEMAND_FEED_FILTER = f"""
SELECT response_id, item_no, period, demand
FROM ({FEED})
WHERE {_REQUEST_FILTER}
QUALIFY 1 = rank() OVER (PARTITION BY period ORDER BY fetched_at DESC, response_id DESC)
"""

DEMAND_LEFT_JOIN = f"""
SELECT reading_id, meter_id, ts, global_active_power, period IS NOT NULL AS matched, demand
FROM ({DATED}) LEFT JOIN ({DEMAND_FEED_FILTER}) ON ts = period
"""

DEMAND_ENRICH = f"""
SELECT readings.*,
    last_value(demand IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS demand
FROM ({DATED}) AS readings
LEFT JOIN (SELECT * FROM ({DEMAND_FEED_UPSERT}) WHERE {_REQUEST_FILTER}) ON ts = period
"""

REGIONAL_DEMAND_ASOF = f"""
WITH readings AS (SELECT * FROM ({DATED}) LEFT JOIN meters USING (meter_id)),
feed AS (SELECT * FROM ({DEMAND_FEED_UPSERT}) WHERE demand IS NOT NULL)
SELECT reading_id, meter_id, ts, global_active_power, readings.respondent, period, demand
FROM readings ASOF LEFT JOIN feed ON readings.respondent = feed.respondent AND ts >= period
"""

DEMAND_CORRELATION = f"""
WITH feed AS (SELECT respondent, period::DATE AS day, demand AS value FROM ({DEMAND_FEED_UPSERT}))
SELECT meter_id, respondent, {_CORRELATION_AGGREGATES}
FROM ({DAILY_SERIES}) LEFT JOIN meters USING (meter_id) LEFT JOIN feed USING (respondent, day)
GROUP BY meter_id, respondent
"""

WEATHER_CORRELATION = f"""
WITH days AS (
    SELECT *, unnest({list(WEATHER_MEASURES)}) AS variable
    FROM ({DAILY_SERIES}) LEFT JOIN meters USING (meter_id)
), weather AS (
    SELECT station_id, day, variable, avg(observed) AS value
    FROM (
        SELECT station_id, period::DATE AS day, unnest({list(WEATHER_MEASURES)}) AS variable,
            unnest([{expand_template("@", WEATHER_MEASURES)}]) AS observed
        FROM weather_readings
    )
    WHERE isfinite(observed)
    GROUP BY ALL
)
SELECT meter_id, variable, {_CORRELATION_AGGREGATES}
FROM days LEFT JOIN weather USING (station_id, day, variable)
GROUP BY meter_id, variable
"""
