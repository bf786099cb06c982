"""Resampling of irregular readings into regular time series.

A daily series has at most one row per day, so its size is bounded by the date range rather than
the number of readings, and a regular per-meter window is safe. Sub-daily buckets can be as numerous
as the readings, so they are never partitioned by meter alone.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.columns import METER_KEY, POWER
from meterwise.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    floor_time,
    timestamp_from_date,
)
from meterwise.functions.numeric import clamp, mean
from meterwise.operators.splits import TEST_FRACTION, exact
from meterwise.sources.storage import broadcast_if_small, checkpoint_to_parquet

# Target number of readings per task when aggregating sub-daily buckets.
TASK_ROWS = 250_000

# Frequencies use pandas offset aliases: a multiple of one of these units, 'W' or 'ME'.
_UNIT_SECONDS = {"min": MINUTE, "h": HOUR, "D": DAY}
_PERIOD_END_BY_FREQ = {
    "W": lambda date: F.date_add(date, 6 - F.weekday(date)),
    "ME": F.last_day,
}


def mean_column_name(column: str) -> str:
    """Return the output name for a column's mean, e.g. ``mean_power`` or ``mean_voltage``."""
    return "mean_power" if column == POWER else f"mean_{column}"


def daily_means(
    readings: DataFrame, keys: Sequence[str] = METER_KEY, column: str = POWER
) -> DataFrame:
    """Compute ``n_readings`` and the mean per key and calendar ``day``, omitting empty days."""
    return (
        readings.where(F.col(column).isNotNull())
        .groupBy(*keys, date_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            mean(column).alias(mean_column_name(column)),
        )
    )


def resample(
    readings: DataFrame,
    freqs: Sequence[str],
    keys: Sequence[str] = METER_KEY,
    column: str = POWER,
) -> DataFrame:
    """Compute ``n_readings`` and the mean per key, ``freq`` and ``bucket`` in a single scan.

    Fixed-width buckets such as '15min', '7h' or '2D' are anchored at midnight of the key's first
    day and labelled by their start. 'W' is labelled by the week-ending Sunday and 'ME' by the last
    day of the month. Empty buckets are omitted.
    """
    widths = [_width(freq) for freq in freqs]
    slot_width = math.gcd(DAY, *widths)
    values = readings.where(F.col(column).isNotNull()).select(
        *keys, floor_time("ts", slot_width).alias("slot"), F.col(column).alias("_value")
    )
    # Widths that evenly divide a day align with every midnight, so no per-key origin is needed.
    if all(DAY % width == 0 for width in widths):
        slots_df = _aggregate_by_slot(values, keys).withColumn("origin", F.lit(0))
    elif slot_width == DAY:
        first_day = F.min("slot").over(Window.partitionBy(*keys))
        slots_df = _aggregate_by_slot(values, keys).withColumn(
            "origin", F.unix_seconds(first_day)
        )
    else:
        row_stats = {name: F.col("_value") for name in ("total", "least", "greatest")}
        slots_df = _repartition_with_origins(values, keys).withColumns(
            {"n": F.lit(1), **row_stats}
        )
    buckets = [
        F.struct(F.lit(freq).alias("freq"), _time_bucket(freq).alias("bucket"))
        for freq in freqs
    ]
    average = clamp(F.sum("total") / F.sum("n"), F.min("least"), F.max("greatest"))
    return (
        slots_df.select("*", F.inline(F.array(buckets)))
        .groupBy(*keys, "freq", "bucket")
        .agg(F.sum("n").alias("n_readings"), average.alias(mean_column_name(column)))
    )


def training_length(n_points: Column, test_share: float = TEST_FRACTION) -> Column:
    """Return the number of leading training points: ``floor(n_points * (1 - test_share))``."""
    train_share = 1 - exact(test_share)
    return F.floor(
        n_points.cast("long") * train_share.numerator / train_share.denominator
    ).cast("int")


def chronological_split(
    series_df: DataFrame,
    test_share: float = TEST_FRACTION,
    keys: Sequence[str] = METER_KEY,
    time: str = "day",
) -> DataFrame:
    """Add ``seq``, ``n_points`` and ``split``, splitting by row count rather than elapsed time."""
    series_window = Window.partitionBy(*keys)
    is_train = F.col("seq") <= training_length(F.col("n_points"), test_share)
    return series_df.withColumns(
        {
            "seq": F.row_number().over(series_window.orderBy(time)),
            "n_points": F.count("*").over(series_window).cast("int"),
        }
    ).withColumn("split", F.when(is_train, "train").otherwise("test"))


def summarize_gaps(days: DataFrame, keys: Sequence[str] = METER_KEY) -> DataFrame:
    """Summarize the date range of each daily series and the number and length of its gaps."""
    previous_day = F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    missing_days = F.coalesce(F.datediff("day", previous_day) - 1, F.lit(0))
    return (
        days.withColumn("missing", missing_days)
        .groupBy(*keys)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.count_if(F.col("missing") > 0).cast("int").alias("n_gaps"),
            F.sum("missing").cast("int").alias("n_missing_days"),
            F.max("missing").alias("longest_gap"),
        )
    )


def is_day_aligned(freq: str) -> bool:
    """Return whether every bucket of ``freq`` starts at midnight."""
    return _width(freq) % DAY == 0


def _aggregate_by_slot(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "slot").agg(
        F.count("*").alias("n"),
        F.sum("_value").alias("total"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
    )


def _repartition_with_origins(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add midnight of each key's first day as ``origin`` and repartition to bound the task size.

    Rows with the same key, day and input split are co-located, so buckets are partially aggregated
    before the next shuffle while a skewed day is still spread across tasks.
    """
    values = checkpoint_to_parquet(values)
    series_key = F.struct(F.lit(0), *keys)
    first_midnight = F.unix_seconds(floor_time(F.min("slot"), DAY)).alias("origin")
    origins_df = (
        values.groupBy(*keys)
        .agg(first_midnight)
        .select(series_key.alias("_series"), "origin")
    )
    n_partitions = 2 + values.count() // TASK_ROWS
    return (
        values.withColumns({"_split": F.spark_partition_id(), "_series": series_key})
        .join(broadcast_if_small(origins_df), "_series")
        .drop("_series")
        .repartition(n_partitions, *keys, date_of("slot"), "_split")
        .drop("_split")
    )


def _width(freq: str) -> int:
    """Return the bucket width in seconds, or one day for 'W' and 'ME', which roll up whole days."""
    if freq in _PERIOD_END_BY_FREQ:
        return DAY
    match = re.fullmatch(rf"([1-9]\d*)?({'|'.join(_UNIT_SECONDS)})", freq)
    if not match:
        raise ValueError(
            f"unknown frequency {freq!r}; use one like '15min', '7h', 'D', 'W', 'ME'"
        )
    return int(match[1] or 1) * _UNIT_SECONDS[match[2]]


def _time_bucket(freq: str) -> Column:
    if freq in _PERIOD_END_BY_FREQ:
        return timestamp_from_date(_PERIOD_END_BY_FREQ[freq](date_of("slot")))
    return floor_time("slot", _width(freq), F.col("origin"))
