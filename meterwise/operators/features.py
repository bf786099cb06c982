"""Feature engineering and high-consumption labelling for model training."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.columns import (
    ID_COLUMNS,
    POWER,
    WEATHER_MEASURES,
    lowercase_columns,
    require_columns,
)
from meterwise.functions.clock import date_of, hour_of
from meterwise.functions.numeric import is_finite, mean
from meterwise.operators.ordering import with_row_number
from meterwise.sources.storage import checkpoint, checkpoint_to_parquet

TIME_FEATURES = ("hour", "day_of_week", "month")


@dataclass(frozen=True)
class FeatureProfile:
    """The target measure to label as high or low, and the measures used as features."""

    target: str
    measures: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        return [*self.measures, *TIME_FEATURES]

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys([self.target, *self.measures]))

    def limited_to(self, measures: Sequence[str]) -> "FeatureProfile":
        """Return a profile restricted to ``measures``, which must include the target."""
        if self.target not in measures:
            raise ValueError(
                f"the measures must include {self.target}, which gives the label"
            )
        return FeatureProfile(
            self.target, tuple(name for name in self.measures if name in measures)
        )


ENERGY_PROFILE = FeatureProfile(
    POWER,
    (
        "voltage",
        "global_intensity",
        "sub_metering_1",
        "sub_metering_2",
        "sub_metering_3",
    ),
)
# Temperature is both a feature and the source of the label, so near-perfect scores are expected.
WEATHER_PROFILE = FeatureProfile("temperature", WEATHER_MEASURES)


def infer_feature_profile(df: DataFrame) -> FeatureProfile:
    """Return the energy profile if ``df`` has an active power column, else the weather profile."""
    return ENERGY_PROFILE if POWER in lowercase_columns(df).columns else WEATHER_PROFILE


def compute_mean_threshold(df: DataFrame, column: str = POWER) -> DataFrame:
    """Return a single row with the global mean as the ``threshold`` above which values are high."""
    return df.agg(mean(column).alias("threshold"))


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Monday is 0) and ``month``."""
    date = date_of("ts")
    return df.withColumns(
        {"hour": hour_of("ts"), "day_of_week": F.weekday(date), "month": F.month(date)}
    )


def with_high_consumption(
    readings: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Add the ``threshold`` (by default the mean), the binary label and the time features."""
    cutoff = (
        compute_mean_threshold(readings).scalar()
        if threshold is None
        else F.lit(float(threshold))
    )
    label = (F.col(POWER) > F.col("threshold")).cast("int")
    labelled = readings.withColumn("threshold", cutoff).withColumn(
        "high_consumption", label
    )
    return with_time_features(labelled)


def build_labelled_features(
    df: DataFrame, profile: FeatureProfile | None = None, threshold: float | None = None
) -> DataFrame:
    """Return the ID columns, ``ts``, features and binary ``label`` for every complete row.

    The label is 1 when the target exceeds ``threshold``, which defaults to its mean over those
    rows. Pass the training set mean to avoid leaking held-out data into the label.
    """
    profile = profile or infer_feature_profile(df)
    complete = _select_complete_rows(df, profile)
    cutoff = (
        compute_mean_threshold(complete, profile.target).scalar()
        if threshold is None
        else threshold
    )
    return _select_features_and_label(complete, profile, cutoff)


def build_training_table(
    df: DataFrame, profile: FeatureProfile | None = None
) -> DataFrame:
    """Like :func:`build_labelled_features`, but checkpointed for repeated training passes."""
    profile = profile or infer_feature_profile(df)
    complete = checkpoint_to_parquet(_select_complete_rows(df, profile))
    return _select_features_and_label(
        complete,
        profile,
        compute_mean_threshold(complete, profile.target).first().threshold,
    )


def build_regression_table(
    readings: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Select and checkpoint the ``features`` of clean readings, with ``target`` as ``label``."""
    if target in features:
        raise ValueError(f"the target {target} cannot be one of its own features")
    df = with_time_features(readings)
    require_columns(df, [target, *features])
    return checkpoint_to_parquet(
        df.select("reading_id", "ts", *features, F.col(target).alias("label"))
    )


def with_duplicate_index(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``copy``, a row number within each ID, so that splits can distinguish duplicate rows."""
    indexed = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    return checkpoint(
        with_row_number(indexed, [id_column], ["_row"], "copy").drop("_row")
    )


def _select_complete_rows(df: DataFrame, profile: FeatureProfile) -> DataFrame:
    df = lowercase_columns(df)
    if "ts" not in df.columns:
        df = df.withColumnRenamed("period", "ts")
    require_columns(df, ["ts", *profile.inputs])
    is_complete = reduce(
        operator.and_, map(is_finite, profile.inputs), F.col("ts").isNotNull()
    )
    return with_time_features(
        df.filter(is_complete).select(*_ids(df), "ts", *profile.inputs)
    )


def _select_features_and_label(
    df: DataFrame, profile: FeatureProfile, threshold: Column | float | None
) -> DataFrame:
    label = (F.col(profile.target) > F.lit(threshold)).cast("int").alias("label")
    return df.select(*_ids(df), "ts", *profile.features, label)


def _ids(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in ID_COLUMNS]
