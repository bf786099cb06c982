"""SQL equivalents of the labelling jobs."""

from meterwise.columns import WEATHER_MEASURES
from meterwise.operators.features import ENERGY_PROFILE
from meterwise.plans.inputs_sql import CLEAN, expand_template

_TIME_FEATURES = """
hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month
"""

HIGH_CONSUMPTION = f"""
SELECT *, avg(global_active_power) OVER () AS threshold,
    (global_active_power > threshold)::INT AS high_consumption, {_TIME_FEATURES}
FROM ({CLEAN})
"""

ENERGY_FEATURES = f"""
SELECT reading_id, meter_id, ts, {expand_template("@", ENERGY_PROFILE.features)}, high_consumption AS label
FROM ({HIGH_CONSUMPTION})
"""

WEATHER_FEATURES = f"""
SELECT observation_id, station_id, ts, {expand_template("@", WEATHER_MEASURES)}, {_TIME_FEATURES},
    (temperature > avg(temperature) OVER ())::INT AS label
FROM (SELECT *, period AS ts FROM weather_readings)
WHERE ts IS NOT NULL AND {expand_template("isfinite(@)", WEATHER_MEASURES, " AND ")}
"""

METER_DAILY_SUMMARY = f"""
SELECT meter_id, ts::DATE AS day, count(*) AS n_readings, avg(global_active_power) AS mean_power,
    sum(high_consumption)::BIGINT AS n_high
FROM ({HIGH_CONSUMPTION})
GROUP BY ALL
"""

WEEKLY_LOAD_PROFILE = f"""
SELECT coalesce(respondent, 'unknown') AS respondent, day_of_week, hour, count(*) AS n_readings,
    count(DISTINCT meter_id) AS n_meters, avg(global_active_power) AS mean_power,
    avg(high_consumption) AS high_share
FROM ({HIGH_CONSUMPTION}) LEFT JOIN meters USING (meter_id)
GROUP BY ALL
"""

HIGH_CONSUMPTION_EPISODES = f"""
WITH starts AS (
    SELECT *, high_consumption > lag(high_consumption, 1, 0)
        OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS is_start
    FROM ({HIGH_CONSUMPTION})
), numbered AS (
    SELECT *, count(*) FILTER (is_start)
        OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS episode
    FROM starts
)
SELECT meter_id, episode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    avg(global_active_power) AS mean_power, max(global_active_power) AS peak_power
FROM numbered
WHERE high_consumption = 1
GROUP BY meter_id, episode
"""

SPLIT_BALANCE = f"""
WITH labels AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n
    FROM ({ENERGY_FEATURES})
    GROUP BY label
), quotas AS (
    SELECT *, (n + 4) // 5 AS n_test, n_test * size // n AS quota, n_test * size % n AS remainder
    FROM labels
), held_out AS (
    SELECT label, size, quota + (
        row_number() OVER (ORDER BY remainder DESC, label) <= n_test - sum(quota) OVER ()
    )::INT AS n_test
    FROM quotas
), sides AS (
    SELECT label, unnest(['train', 'test', 'all']) AS split,
        unnest([size - n_test, n_test, size]) AS n
    FROM held_out
)
SELECT split, sum(n)::BIGINT AS n_rows, sum(n * label)::BIGINT AS n_high,
    n_high / n_rows AS high_share
FROM sides
WHERE n > 0
GROUP BY split
"""

STRATIFIED_FOLDS_ORDERED = f"""
SELECT reading_id, ts, label,
    (ntile(5) OVER (PARTITION BY label ORDER BY ts, reading_id) - 1)::INT AS fold
FROM ({ENERGY_FEATURES})
"""

CONTIGUOUS_FOLDS = f"""
SELECT reading_id, ts, (ntile(5) OVER (ORDER BY ts, reading_id) - 1)::INT AS fold FROM ({CLEAN})
"""

_Z_SCORE = """
(@ - avg(@) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop(@) FILTER (split = 'train') OVER (), 0), 1) AS @
"""

STANDARD_SCALE = f"""
SELECT reading_id, split, {expand_template(_Z_SCORE, ENERGY_PROFILE.features)}
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (ORDER BY ts DESC, reading_id DESC) <= count(*) OVER () // 5
        THEN 'test' ELSE 'train' END AS split
    FROM ({ENERGY_FEATURES})
)
"""
