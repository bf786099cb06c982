"""High-consumption analysis: daily summaries, regional weekly profiles and episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.columns import METER_KEY, POWER, TIME_ORDER
from meterwise.functions.clock import date_of
from meterwise.functions.numeric import mean
from meterwise.operators.features import compute_mean_threshold, with_time_features
from meterwise.operators.ordering import with_row_number, with_running_aggregates
from meterwise.sources.storage import checkpoint

UNKNOWN_REGION = "unknown"


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the reading count, mean power and high-reading count per meter and day."""
    return (
        _with_high_power_flag(readings, "ts")
        .groupBy(*METER_KEY, date_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            mean(POWER).alias("mean_power"),
            F.count_if("high").alias("n_high"),
        )
    )


def weekly_profile(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute reading and meter counts, mean power and high share per region, weekday and hour."""
    # Pre-aggregate each meter to the 168 hours of a week to keep the join small and avoid a
    # distinct count of meters.
    per_meter = (
        with_time_features(_with_high_power_flag(readings, "ts"))
        .groupBy(*METER_KEY, "day_of_week", "hour")
        .agg(
            F.count("*").alias("n"),
            F.sum(POWER).alias("power"),
            F.count_if("high").alias("high"),
        )
    )
    region = F.coalesce("respondent", F.lit(UNKNOWN_REGION)).alias("respondent")
    return (
        per_meter.join(meters, list(METER_KEY), "left")
        .groupBy(region, "day_of_week", "hour")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count("*").alias("n_meters"),
            (F.sum("power") / F.sum("n")).alias("mean_power"),
            (F.sum("high") / F.sum("n")).alias("high_share"),
        )
    )


def find_high_episodes(readings: DataFrame) -> DataFrame:
    """Find each meter's runs of consecutive high readings and number them chronologically."""
    # Gaps and islands: the count of preceding low readings uniquely identifies each run.
    low_flags = {"lows_before": (~F.col("high")).cast("int")}
    runs = (
        with_running_aggregates(
            _with_high_power_flag(readings, *TIME_ORDER),
            METER_KEY,
            TIME_ORDER,
            sum_before=low_flags,
        )
        .filter("high")
        .groupBy(*METER_KEY, "lows_before")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_readings"),
            mean(POWER).alias("mean_power"),
            F.max(POWER).alias("peak_power"),
        )
    )
    return with_row_number(
        checkpoint(runs), METER_KEY, ["lows_before"], "episode"
    ).select(
        *METER_KEY,
        "episode",
        "start_ts",
        "end_ts",
        "n_readings",
        "mean_power",
        "peak_power"
    )


def _with_high_power_flag(readings: DataFrame, *columns: str) -> DataFrame:
    """Flag above-mean power, checkpointing meter key, power and ``columns`` to avoid reparsing."""
    projected = checkpoint(readings.select(*METER_KEY, POWER, *columns))
    return projected.withColumn(
        "high", F.col(POWER) > compute_mean_threshold(projected).scalar()
    )
