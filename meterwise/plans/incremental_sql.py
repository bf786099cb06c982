"""SQL equivalents of the incremental jobs, computing each final table in a single batch."""

from meterwise.plans.inputs_sql import FEED, CLEAN_WITH_RECEIVED_AT, expand_template

READINGS_UPSERT = f"""
SELECT meter_id, ts, reading_id, received_at, {expand_template("@")}
FROM ({CLEAN_WITH_RECEIVED_AT})
QUALIFY 1 = row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, reading_id DESC)
"""

DEMAND_FEED_UPSERT = f"""
SELECT respondent, period, demand, response_id, fetched_at
FROM ({FEED})
WHERE respondent IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY respondent, period ORDER BY fetched_at DESC, response_id DESC, item_no DESC
)
"""

DAILY_MEANS_REFRESH = f"""
SELECT meter_id, ts::DATE AS day, count(*) AS n_readings, avg(global_active_power) AS mean_power
FROM ({READINGS_UPSERT})
GROUP BY ALL
"""
