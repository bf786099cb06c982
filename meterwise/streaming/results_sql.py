"""SQL for the expected results of the streaming jobs once all input has been processed."""

from meterwise.plans.evaluation_sql import CONFUSION_COUNTS, VALID_SCORES
from meterwise.plans.incremental_sql import DEMAND_FEED_UPSERT
from meterwise.plans.inputs_sql import CLEAN, CLEAN_WITH_RECEIVED_AT
from meterwise.plans.loading_sql import FILE_VALIDATION, LOAD_CLEAN_FILES

FILE_LEDGER = f"""
SELECT file_id, files.meter_id, status, count(ts) AS n_loaded,
    n_data_lines - count(ts) AS n_dropped, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({FILE_VALIDATION}) AS files LEFT JOIN ({LOAD_CLEAN_FILES}) USING (file_id)
GROUP BY file_id, files.meter_id, status, n_data_lines
"""

DISTINCT_READINGS = f"SELECT DISTINCT * EXCLUDE (reading_id) FROM ({CLEAN})"

HOURLY_MEANS = f"""
SELECT meter_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    avg(global_active_power) AS mean_power
FROM ({CLEAN_WITH_RECEIVED_AT})
WHERE received_at <= ts + INTERVAL 24 HOUR
GROUP BY ALL
"""

REGION_DAYS = f"""
WITH consumption AS (
    SELECT respondent, ts::DATE AS day, count(*) AS n_readings,
        avg(global_active_power) AS mean_power
    FROM ({CLEAN}) JOIN meters USING (meter_id)
    WHERE respondent IS NOT NULL
    GROUP BY ALL
)
SELECT consumption.*, demand
FROM consumption
LEFT JOIN (SELECT *, period::DATE AS day FROM ({DEMAND_FEED_UPSERT})) USING (respondent, day)
"""

DAILY_ACCURACY = f"""
SELECT model_name, scored_at::DATE AS day, {CONFUSION_COUNTS},
    avg((actual = predicted)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM ({VALID_SCORES}))
GROUP BY ALL
"""

ALERTS = f"""
SELECT reading_id, meter_id, ts, received_at, global_active_power,
    avg(global_active_power) OVER () AS threshold
FROM ({CLEAN_WITH_RECEIVED_AT})
QUALIFY global_active_power > threshold
"""
