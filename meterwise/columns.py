"""Shared column names and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

POWER = "global_active_power"

# Household meter measurement columns, in export file order.
MEASURES = (
    POWER,
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
WEATHER_MEASURES = ("temperature", "humidity", "wind_speed")

ID_COLUMNS = (
    "reading_id",
    "file_id",
    "line_no",
    "meter_id",
    "observation_id",
    "station_id",
)

# The key that identifies a time series, and the sort key that totally orders the readings.
METER_KEY = ("meter_id",)
TIME_ORDER = ("ts", "reading_id")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column in ``names`` is missing. Does not trigger a Spark job."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the input has {df.columns}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any differ only in case."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return df if names == df.columns else df.toDF(*names)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ID_COLUMNS) -> list[str]:
    """Return the numeric columns to profile, excluding identifiers by default."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
