"""Incremental jobs that upsert micro-batches into a target table in arrival order.

Reuse the same ``output_dir`` to resume an interrupted run or to merge newly arrived data.
Progress is tracked per file, so only new files are read, regardless of their rows' event times.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterwise.columns import MEASURES, POWER
from meterwise.operators import cleaning, revisions, series
from meterwise.sources.feed import flatten_responses
from meterwise.streaming.runner import N_BATCHES, StreamingJob

# The demand table has only one row per region and day, regardless of fetch frequency.
_DEMAND_PARTITION_DAYS = 366


def readings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert into ``current_readings``, keeping the latest version per meter and timestamp."""
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    readings = cleaning.clean(job.source("meter_readings"))
    table = job.table("current_readings", readings, "ts")
    job.on_batch(
        "current_readings", readings, partial(revisions.upsert_readings, table)
    )
    job.run()
    return table.read().select("meter_id", "ts", "reading_id", "received_at", *MEASURES)


def demand_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert into ``current_demand``, keeping the latest revision per region and day."""
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    feed = flatten_responses(job.source("demand_responses"))
    table = job.table("current_demand", feed, "period", _DEMAND_PARTITION_DAYS)
    job.on_batch("current_demand", feed, partial(revisions.upsert_demand, table))
    job.run()
    return table.read().select(
        "respondent", "period", "demand", "response_id", "fetched_at"
    )


def daily_means_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Incrementally refresh ``daily_means`` as late data and corrections arrive.

    The ``current_power`` state table stores the latest value per meter and timestamp.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    readings = cleaning.clean(job.source("meter_readings"))
    power = readings.select("meter_id", "ts", *revisions.READING_VERSION, POWER)
    state = job.table("current_power", power, "ts")
    means = job.table("daily_means", series.daily_means(power), "day")
    job.on_batch(
        "daily_means", power, partial(revisions.refresh_daily_means, means, state)
    )
    job.run()
    return means.read()
