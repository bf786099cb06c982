"""Parse raw text readings into typed columns and report rejected rows and data quality.

Raw readings have ``date_text``, ``time_text`` and one string column per measure. Other columns,
such as identifiers, pass through. Everything except profiling is stateless and supports streaming.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.columns import MEASURES, METER_KEY, lowercase_columns, require_columns
from meterwise.functions.clock import date_of, hour_of
from meterwise.functions.parsing import (
    MISSING_MARKER,
    is_blank,
    is_number,
    to_number,
    to_timestamp,
    with_pushdown_barrier,
)

_TIME_COLUMNS = ("date_text", "time_text")


def clean(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse readings, keeping those with a valid ``ts`` and a numeric value for every measure."""
    measure_exprs = {name: to_number(name) for name in measures}
    parsed = with_pushdown_barrier(
        _validate_raw_schema(raw, measures),
        ts=to_timestamp(*_TIME_COLUMNS),
        **measure_exprs,
    )
    return parsed.drop(*_TIME_COLUMNS).dropna(subset=["ts", *measures])


def parse_with_rejects(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse all rows, keeping the raw columns in ``spoiled`` for those :func:`clean` would drop.

    This lets a job that needs both valid and rejected rows parse the valid ones only once.
    """
    raw = _validate_raw_schema(raw, measures)
    measure_exprs = {name: to_number(name) for name in measures}
    with_raw_struct = raw.withColumn("spoiled", F.struct("*"))
    parsed = with_pushdown_barrier(
        with_raw_struct, ts=to_timestamp(*_TIME_COLUMNS), **measure_exprs
    )
    has_null = reduce(operator.or_, (F.isnull(name) for name in ("ts", *measures)))
    return parsed.drop(*_TIME_COLUMNS).withColumn(
        "spoiled", F.when(has_null, F.col("spoiled"))
    )


def parse_timestamped_readings(
    raw: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse readings, keeping those with a valid ``ts``. Non-numeric measures become null."""
    raw = _validate_raw_schema(raw, measures)
    timestamped = with_pushdown_barrier(raw, ts=to_timestamp(*_TIME_COLUMNS)).dropna(
        subset="ts"
    )
    other_cols = [
        name for name in timestamped.columns if name not in (*_TIME_COLUMNS, *measures)
    ]
    return timestamped.select(
        *other_cols, *(to_number(name).alias(name) for name in measures)
    )


def with_calendar_columns(readings: DataFrame) -> DataFrame:
    """Add ``hour``, ``day`` of the month, ``month`` and ``weekday`` (Monday is 0)."""
    date = date_of("ts")
    return readings.withColumns(
        {
            "hour": hour_of("ts"),
            "day": F.dayofmonth(date),
            "month": F.month(date),
            "weekday": F.weekday(date),
        }
    )


def get_rejected_rows(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with ``reason`` and ``bad_measures``."""
    raw = _validate_raw_schema(raw, measures)
    flags = {f"_bad_{name}": ~is_number(name) for name in measures}
    flagged = with_pushdown_barrier(
        raw, _bad_time=to_timestamp(*_TIME_COLUMNS).isNull(), **flags
    )
    missing = [is_blank(name) | (F.col(name) == MISSING_MARKER) for name in measures]
    reason = (
        F.when(F.col("_bad_time"), "bad_timestamp")
        .when(reduce(operator.or_, missing), "missing_measure")
        .otherwise("not_a_number")
    )
    bad_measures = F.array_compact(
        F.array(*(F.when(F.col(f"_bad_{name}"), name) for name in measures))
    )
    return flagged.filter(F.greatest("_bad_time", *flags)).select(
        *raw.columns, reason.alias("reason"), bad_measures.alias("bad_measures")
    )


def profile_raw_values(
    raw: DataFrame, keys: Sequence[str] = METER_KEY, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count empty, marked-missing, invalid and numeric values per key and measure."""
    count_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count_if(is_blank(name)).alias("n_empty"),
            F.count_if(F.col(name) == MISSING_MARKER).alias("n_marked"),
            F.count_if(is_number(name)).alias("n_numeric"),
        )
        for name in measures
    ]
    counts = raw.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.array(count_aggs).alias("cells")
    )
    n_missing = F.col("n_rows") - F.col("n_numeric")
    return counts.select(*keys, "n_rows", F.inline("cells")).select(
        *keys,
        "measure",
        "n_rows",
        "n_empty",
        "n_marked",
        (n_missing - F.col("n_empty") - F.col("n_marked")).alias("n_invalid"),
        "n_numeric",
        F.try_divide(n_missing, F.col("n_rows")).alias("missing_share"),
    )


def _validate_raw_schema(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    raw = lowercase_columns(raw)
    require_columns(raw, [*_TIME_COLUMNS, *measures])
    return raw
