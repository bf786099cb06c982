"""SQL equivalents of the time-series jobs."""

from meterwise.plans.inputs_sql import CLEAN, DAILY_SERIES, DATED, expand_template

_FORWARD_FILL_TEMPLATE = "last_value(readings.@ IGNORE NULLS) OVER so_far"

FORWARD_FILL = f"""
SELECT reading_id, meter_id, ts, {expand_template(f"{_FORWARD_FILL_TEMPLATE} AS @")},
    {expand_template(f"(readings.@ IS NULL AND {_FORWARD_FILL_TEMPLATE} IS NOT NULL)::INT", separator=" + ")} AS n_filled
FROM ({DATED}) AS readings
WINDOW so_far AS (PARTITION BY meter_id ORDER BY ts, reading_id)
"""

CONSUMPTION_TRACE = f"""
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS seq,
    reading_id, ts, global_active_power
FROM ({DATED})
"""

RESAMPLE_DAILY = DAILY_SERIES

RESAMPLE_CALENDAR = f"""
SELECT meter_id, freq,
    CASE freq WHEN 'W' THEN date_trunc('week', ts)::DATE + 6 ELSE last_day(ts) END AS bucket,
    count(*) AS n_readings, avg(global_active_power) AS mean_power
FROM (SELECT *, unnest(['W', 'ME']) AS freq FROM ({CLEAN}))
GROUP BY ALL
"""

RESAMPLE_FIXED_WIDTH = f"""
WITH readings AS (
    SELECT *, date_trunc('day', min(ts) OVER (PARTITION BY meter_id))::TIMESTAMP AS origin
    FROM ({CLEAN})
)
SELECT meter_id, freq,
    origin + to_minutes(date_sub('minute', origin, ts) // width * width) AS bucket,
    count(*) AS n_readings, avg(global_active_power) AS mean_power
FROM (
    SELECT *, unnest(['15min', '7h', '2D']) AS freq, unnest([15, 420, 2880]) AS width FROM readings
)
GROUP BY ALL
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT meter_id, day, mean_power,
    (row_number() OVER (PARTITION BY meter_id ORDER BY day))::INT AS seq,
    (count(*) OVER (PARTITION BY meter_id))::INT AS n_points,
    CASE WHEN seq <= 4 * n_points // 5 THEN 'train' ELSE 'test' END AS split
FROM ({DAILY_SERIES})
"""

SERIES_GAPS = f"""
SELECT meter_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
    (count(*) FILTER (missing > 0))::INT AS n_gaps, sum(missing)::INT AS n_missing_days,
    max(missing)::INT AS longest_gap
FROM (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY meter_id ORDER BY day) - day - 1, 0) AS missing
    FROM ({DAILY_SERIES})
)
GROUP BY meter_id
"""
