"""Shared helpers that read and prepare job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterwise.columns import MEASURES
from meterwise.operators import cleaning, features, series
from meterwise.operators.enrichment import FeedRequest, forward_fill_demand
from meterwise.operators.features import ENERGY_PROFILE, FeatureProfile
from meterwise.sources.exports import (
    METER_ID_PATTERN,
    read_folder_lines,
    extract_upload_lines,
)
from meterwise.sources.feed import flatten_responses, require_successful_response
from meterwise.sources.storage import Location
from meterwise.sources.tables import repartition_for_parsing, read_table, table_path


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter readings, with reported values as unparsed strings."""
    return read_table(spark, data_dir, "meter_readings")


def read_readings_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings without ``received_at``, repartitioned for parallel parsing."""
    return repartition_for_parsing(
        read_raw_readings(spark, data_dir).drop("received_at"), "reading_id"
    )


def clean(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Read readings whose timestamp and ``measures`` are all valid, pruning other measures."""
    unused_measures = [name for name in MEASURES if name not in measures]
    return cleaning.clean(
        read_readings_for_parsing(spark, data_dir).drop(*unused_measures), measures
    )


def read_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read readings with a valid timestamp, leaving missing measures as null."""
    return cleaning.parse_timestamped_readings(
        read_readings_for_parsing(spark, data_dir)
    )


def dated_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read timestamped readings and add hour, day, month and weekday columns."""
    return cleaning.with_calendar_columns(read_dated_readings(spark, data_dir))


def enriched(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Read timestamped readings with calendar columns and forward-filled ``demand``.

    Fails if the feed has no successful response.
    """
    responses = read_table(spark, data_dir, "demand_responses")
    require_successful_response(responses)
    readings = dated_with_calendar(spark, data_dir)
    return forward_fill_demand(
        readings,
        flatten_responses(responses),
        request,
        counted_on=read_raw_readings(spark, data_dir),
    )


def read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean power for each meter."""
    return series.daily_means(clean(spark, data_dir))


def training_rows(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Materialise the energy features and label for readings that have all ``measures``."""
    profile = ENERGY_PROFILE.limited_to(measures)
    return features.build_training_table(
        clean(spark, data_dir, measures).drop("meter_id"), profile
    )


def read_labelled_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureProfile]:
    """Return labelled weather rows with a duplicate index (``copy``), and their feature profile."""
    observations = read_table(spark, data_dir, "weather_readings")
    labelled = features.with_duplicate_index(
        features.build_training_table(observations), "observation_id"
    )
    return labelled, features.infer_feature_profile(observations)


def read_demand_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the demand feed, keeping all revisions."""
    return flatten_responses(read_table(spark, data_dir, "demand_responses"))


def read_export_lines(
    spark: SparkSession,
    data_dir: str,
    delimiter: str | None = None,
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Read export lines from the ``reading_files`` table, falling back to files in ``data_dir``."""
    if Location(spark, table_path(data_dir, "reading_files")).exists():
        return extract_upload_lines(
            read_table(spark, data_dir, "reading_files"), delimiter
        )
    return read_folder_lines(spark, data_dir, delimiter, meter_pattern)
