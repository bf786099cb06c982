"""Jobs that load the regional demand feed and relate readings to demand and weather."""

from pyspark.sql import DataFrame, SparkSession

from meterwise.columns import POWER
from meterwise.operators import enrichment
from meterwise.operators.enrichment import FeedRequest
from meterwise.plans import inputs
from meterwise.sources.feed import feed_problems, flatten_responses
from meterwise.sources.outputs import publish
from meterwise.sources.tables import read_table

_POWER_READING_COLUMNS = ("reading_id", "meter_id", "ts", POWER)


def demand_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw feed responses into typed daily rows.

    Writes ``demand_feed``, and ``feed_problems`` for fully or partially rejected responses.
    """
    responses = read_table(spark, data_dir, "demand_responses")
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            demand_feed=flatten_responses(responses),
            feed_problems=feed_problems(responses),
        )
    return tables["demand_feed"]


def demand_feed_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed responses that failed, were malformed or contained invalid periods."""
    return feed_problems(read_table(spark, data_dir, "demand_responses"))


def demand_feed_filter(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Return the latest published daily demand for one region and date range."""
    return enrichment.get_latest_published(
        inputs.read_demand_feed(spark, data_dir), request
    )


def demand_left_join(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Left join readings to published demand on an exact match of timestamp and feed period."""
    readings = inputs.read_dated_readings(spark, data_dir).select(
        *_POWER_READING_COLUMNS
    )
    return enrichment.join_demand(
        readings, demand_feed_filter(spark, data_dir, request)
    )


def demand_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: FeedRequest = FeedRequest(),
) -> DataFrame:
    """Enrich readings with demand, joined at midnight and forward-filled per meter.

    Fails if the feed has no successful response. Writes ``enriched_readings``.
    """
    enriched = inputs.enriched(spark, data_dir, request)
    with publish(spark, output_dir) as run:
        return run.write("enriched_readings", enriched)


def regional_demand_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest known demand for its meter's region."""
    readings = inputs.read_dated_readings(spark, data_dir).select(
        *_POWER_READING_COLUMNS
    )
    meters = read_table(spark, data_dir, "meters")
    return enrichment.join_demand_as_of(
        readings, meters, inputs.read_demand_feed(spark, data_dir)
    )


def demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each meter's daily consumption with its region's demand."""
    daily = inputs.read_daily_series(spark, data_dir)
    meters = read_table(spark, data_dir, "meters")
    return enrichment.correlate_with_demand(
        daily, meters, inputs.read_demand_feed(spark, data_dir)
    )


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each meter's daily consumption with the weather at its station."""
    daily = inputs.read_daily_series(spark, data_dir)
    meters = read_table(spark, data_dir, "meters")
    weather = read_table(spark, data_dir, "weather_readings")
    return enrichment.correlate_with_weather(daily, meters, weather)
