"""SQL equivalents of the exploration jobs."""

from meterwise.columns import MEASURES
from meterwise.plans.demand_sql import DEMAND_ENRICH
from meterwise.plans.inputs_sql import DATED, expand_template

_VARIABLES = [*MEASURES, "hour", "day", "month", "weekday"]
_BOX_STAT_COLUMNS = ["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]

_UNPIVOTED_VALUES = f"""
SELECT reading_id, meter_id, ts, unnest({_VARIABLES}) AS variable,
    unnest([{expand_template("@", _VARIABLES)}]) AS value
FROM ({DATED})
"""

_STATISTICS = """
count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
quantile_cont(value, 0.75) AS q3, max(value) AS max_value
"""

_DISTRIBUTION_STATS = f"""
SELECT *, max_value - min_value AS span,
    least(span / (log2(greatest(n, 1)) + 1),
        greatest(2 * (q3 - q1) / cbrt(n), span / (2 * sqrt(n)))) AS widest,
    CASE WHEN span > 0 THEN ceil(span / widest - 1e-9)::INT WHEN n > 0 THEN 1 END AS n_bins,
    CASE WHEN span > 0 THEN span / n_bins ELSE 1 END AS width,
    CASE WHEN span > 0 THEN min_value ELSE min_value - 0.5 END AS edge
FROM (SELECT variable, {_STATISTICS} FROM ({_UNPIVOTED_VALUES}) GROUP BY variable)
"""

_OUTLIER_FLAGS = f"""
SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - value > 1e-9 THEN 'low'
    WHEN value - q3 - 1.5 * (q3 - q1) > 1e-9 THEN 'high' END AS side
FROM ({_UNPIVOTED_VALUES}) JOIN ({_DISTRIBUTION_STATS}) USING (variable)
"""


def _build_overview_sql(readings_sql: str, variables: list[str]) -> str:
    return f"""
    WITH cells AS (
        SELECT unnest({[*variables, "ts"]}) AS variable,
            unnest([{expand_template("@", variables)}, epoch(ts)]) AS value
        FROM ({readings_sql})
    )
    SELECT * REPLACE (CASE WHEN variable <> 'ts' THEN std END AS std)
    FROM (
        SELECT variable, count(*) AS n_rows, {len(variables) + 3} AS n_columns, {_STATISTICS}
        FROM cells
        GROUP BY variable
    )
    """


def _build_correlation_sql(readings_sql: str, variables: list[str]) -> str:
    return f"""
    WITH firsts AS (
        SELECT cells, unnest({variables}) AS variable_a, unnest(cells) AS a
        FROM (SELECT [{expand_template("@", variables)}] AS cells FROM ({readings_sql}))
    )
    SELECT variable_a, variable_b, count(a + b) AS n,
        CASE WHEN regr_sxx(a, b) > 0 AND regr_syy(a, b) > 0 THEN corr(a, b) END AS r
    FROM (SELECT variable_a, a, unnest({variables}) AS variable_b, unnest(cells) AS b FROM firsts)
    GROUP BY variable_a, variable_b
    """


READINGS_PREVIEW = f"SELECT * FROM ({DATED}) ORDER BY reading_id LIMIT 10"

DATASET_OVERVIEW = _build_overview_sql(DATED, _VARIABLES)

ENRICHED_OVERVIEW = _build_overview_sql(DEMAND_ENRICH, [*_VARIABLES, "demand"])

METER_DESCRIBE = f"""
SELECT meter_id, variable AS measure, {_STATISTICS}
FROM ({_UNPIVOTED_VALUES})
WHERE variable IN {MEASURES}
GROUP BY meter_id, variable
"""

HISTOGRAM = f"""
WITH figures AS ({_DISTRIBUTION_STATS}), filled AS (
    SELECT variable, least(n_bins - 1, floor((value - edge) / width + 1e-9)) AS bin,
        count(*) AS bin_count
    FROM ({_UNPIVOTED_VALUES}) JOIN figures USING (variable)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT variable, bin::INT AS bin, edge + bin * width AS bin_low,
    edge + (bin + 1) * width AS bin_high, coalesce(bin_count, 0) AS bin_count
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM figures) LEFT JOIN filled USING (variable, bin)
"""

KDE = f"""
WITH grid AS (
    SELECT *, std * pow(n, -0.2) AS bandwidth, min_value + point * span / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM ({_DISTRIBUTION_STATS}) WHERE span > 0)
), heights AS (
    SELECT variable, point, x, n, width,
        sum(copies * exp(-pow((x - value) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi())))
            AS height
    FROM grid
    JOIN (SELECT variable, value, count(*) AS copies FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL) USING (variable)
    GROUP BY ALL
)
SELECT variable, point, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density,
    density * n * width AS scaled
FROM heights
"""

BOX_STATS = f"""
SELECT variable, n, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM ({_OUTLIER_FLAGS})
GROUP BY variable, n, q1, median, q3
"""

BOX_OUTLIERS = f"""
SELECT reading_id, variable, meter_id, ts, value, side FROM ({_OUTLIER_FLAGS}) WHERE side IS NOT NULL
"""

CORRELATION_MATRIX = _build_correlation_sql(DATED, _VARIABLES)

ENRICHED_CORRELATION_MATRIX = _build_correlation_sql(
    DEMAND_ENRICH, [*_VARIABLES, "demand"]
)

EXPLORATION_REPORT = f"""
SELECT 'histogram' AS chart, variable, bin::TEXT AS item, bin_count::DOUBLE AS value
FROM ({HISTOGRAM})
UNION ALL
SELECT 'kde', variable, point::TEXT, scaled FROM ({KDE})
UNION ALL
SELECT 'box', variable, unnest({_BOX_STAT_COLUMNS}), unnest([{expand_template("@", _BOX_STAT_COLUMNS)}])
FROM ({BOX_STATS})
UNION ALL
SELECT 'correlation', variable_a, variable_b, r FROM ({CORRELATION_MATRIX})
"""
