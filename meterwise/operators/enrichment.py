"""Join and correlate meter readings with regional demand and station weather data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.columns import METER_KEY, WEATHER_MEASURES
from meterwise.functions.clock import date_of, epoch_day, timestamp_from_date
from meterwise.functions.numeric import finite_or_null, mean, pearson
from meterwise.operators.ordering import forward_fill
from meterwise.operators.revisions import get_latest_demand
from meterwise.sources.storage import broadcast_if_small, checkpoint


@dataclass(frozen=True)
class FeedRequest:
    """A request for one region's daily demand from ``start`` to ``end``, inclusive."""

    respondent: str = "NYIS"
    start: date = date(2023, 1, 1)
    end: date = date(2023, 12, 31)

    def rows_of(self, feed: DataFrame) -> DataFrame:
        start_ts = timestamp_from_date(F.lit(self.start))
        end_ts = timestamp_from_date(F.lit(self.end))
        in_range = F.col("period").between(start_ts, end_ts)
        return feed.filter((F.col("respondent") == self.respondent) & in_range)


def get_latest_published(
    feed: DataFrame, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Return each requested day's rows from the latest response that contains that day."""
    requested = checkpoint(request.rows_of(feed))
    # Safe to broadcast: one row per requested day.
    latest_responses = requested.groupBy("period").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias(
            "response_id"
        )
    )
    latest = requested.join(
        F.broadcast(latest_responses), ["period", "response_id"], "left_semi"
    )
    return latest.select("response_id", "item_no", "period", "demand")


def join_demand(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Left join every feed row whose period equals ``ts``, adding ``matched`` and ``demand``."""
    lookup = feed.select(
        F.col("period").alias("ts"), F.lit(True).alias("matched"), "demand"
    )
    joined = readings.join(broadcast_if_small(lookup), "ts", "left")
    return joined.select(
        *readings.columns, F.col("matched").isNotNull().alias("matched"), "demand"
    )


def forward_fill_demand(
    readings: DataFrame,
    feed: DataFrame,
    request: FeedRequest = FeedRequest(),
    keys: Sequence[str] = METER_KEY,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``demand`` on the exact timestamp, then forward fill it per meter.

    A meter with no reading at midnight misses that day's value. See :func:`join_demand_as_of`
    for a lookup without this limitation.
    """
    # Safe to broadcast: one row per requested day.
    daily = get_latest_demand(request.rows_of(feed)).select(
        F.col("period").alias("ts"), "demand"
    )
    joined = readings.join(F.broadcast(checkpoint(daily)), "ts", "left")
    filled = forward_fill(joined, ["demand"], keys, counted_on=counted_on)
    return filled.select(*readings.columns, "demand")


def join_demand_as_of(
    readings: DataFrame, meters: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the meter's ``respondent`` and its latest known ``period`` and ``demand`` as of ``ts``.

    Each feed value is exploded into one row per day it is in effect. This turns the as-of join
    into an equi-join and avoids sorting the readings.
    """
    demand = get_latest_demand(feed).filter(F.col("demand").isNotNull())
    demand = checkpoint(demand.select("respondent", "period", "demand"))
    day = epoch_day("period")
    next_day = F.lead(day).over(Window.partitionBy("respondent").orderBy("period"))
    daily_demand = demand.withColumn("until", F.coalesce(next_day - 1, day)).select(
        *demand.columns, F.explode(F.sequence(day, "until")).alias("feed_day")
    )
    last_days = demand.groupBy("respondent").agg(F.max(day).alias("last_day"))
    meter_regions = meters.select(*METER_KEY, "respondent").join(
        last_days, "respondent", "left"
    )
    return (
        readings.join(broadcast_if_small(meter_regions), list(METER_KEY), "left")
        .withColumn("feed_day", F.least(epoch_day("ts"), "last_day"))
        .join(broadcast_if_small(daily_demand), ["respondent", "feed_day"], "left")
        .select(*readings.columns, "respondent", "period", "demand")
    )


def correlate_with_demand(
    daily_power: DataFrame, meters: DataFrame, feed: DataFrame
) -> DataFrame:
    """Correlate each meter's daily mean power with its region's demand."""
    demand = get_latest_demand(feed).select(
        "respondent", date_of("period").alias("day"), "demand"
    )
    return (
        daily_power.join(
            meters.select(*METER_KEY, "respondent"), list(METER_KEY), "left"
        )
        .join(demand, ["respondent", "day"], "left")
        .groupBy(*METER_KEY, "respondent")
        .agg(*_power_correlation_aggs("demand"))
    )


def correlate_with_weather(
    daily_power: DataFrame, meters: DataFrame, weather: DataFrame
) -> DataFrame:
    """Correlate each meter's daily mean power with the daily mean of each weather variable."""
    daily_weather = weather.groupBy("station_id", date_of("period").alias("day")).agg(
        *(mean(finite_or_null(F.col(name))).alias(name) for name in WEATHER_MEASURES)
    )
    return (
        daily_power.join(
            meters.select(*METER_KEY, "station_id"), list(METER_KEY), "left"
        )
        .join(daily_weather, ["station_id", "day"], "left")
        .unpivot(
            [*METER_KEY, "mean_power"], list(WEATHER_MEASURES), "variable", "value"
        )
        .groupBy(*METER_KEY, "variable")
        .agg(*_power_correlation_aggs("value"))
    )


def _power_correlation_aggs(column: str) -> list:
    power = F.when(F.col(column).isNotNull(), F.col("mean_power"))
    return [
        F.count(column).cast("int").alias("n_days"),
        pearson(power, column).alias("r"),
    ]
