"""Jobs that label high consumption, summarise it, and prepare features, splits and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import POWER
from meterwise.models.scaling import Standardizer
from meterwise.operators import consumption, features, splits
from meterwise.operators.features import ENERGY_PROFILE, FeatureProfile
from meterwise.operators.splits import N_FOLDS, TEST_FRACTION
from meterwise.plans import inputs
from meterwise.session import SEED
from meterwise.sources.storage import checkpoint, checkpoint_to_parquet
from meterwise.sources.tables import read_table


def high_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clean readings as 1 where power exceeds the global mean."""
    # Checkpoint first so that computing the mean does not parse the input a second time.
    return features.with_high_consumption(
        checkpoint_to_parquet(inputs.clean(spark, data_dir))
    )


def energy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and the eight features used to train the energy models."""
    return features.build_training_table(inputs.clean(spark, data_dir))


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and six features for weather observations, which have no power column."""
    return features.build_labelled_features(
        read_table(spark, data_dir, "weather_readings")
    )


def meter_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean power and high-consumption reading count per meter and day."""
    return consumption.daily_summary(inputs.clean(spark, data_dir))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise high consumption by region, weekday and hour."""
    meters = read_table(spark, data_dir, "meters")
    return consumption.weekly_profile(inputs.clean(spark, data_dir), meters)


def high_consumption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive high-consumption readings for each meter."""
    return consumption.find_high_episodes(inputs.clean(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split readings into train and test sets, stratified by label."""
    split_df = splits.stratified_split(_read_labels(spark, data_dir), test_share, seed)
    return split_df.select("reading_id", "label", "split")


def split_balance(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Report row counts and class balance for the stratified train and test sets, and overall.

    Run it before training: a class that is rare or absent makes accuracy and AUC meaningless.
    """
    return (
        stratified_split(spark, data_dir, test_share)
        .rollup("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("n_high"),
            F.avg("label").alias("high_share"),
        )
        .fillna({"split": "all"})
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign readings to folds, stratified by label."""
    folds = splits.assign_random_folds(
        _read_labels(spark, data_dir), n_folds, seed, label="label"
    )
    return folds.select("reading_id", "label", "fold")


def stratified_folds_ordered(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign readings to stratified folds that are contiguous in time within each class."""
    folds = splits.assign_time_folds(
        _read_labels(spark, data_dir), n_folds, label="label"
    )
    return folds.select("reading_id", "ts", "label", "fold")


def contiguous_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign readings to folds that are contiguous in time, without stratification."""
    timestamps = checkpoint(inputs.clean(spark, data_dir).select("reading_id", "ts"))
    return splits.assign_time_folds(timestamps, n_folds)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to z-scores, fitting only on the training rows of a chronological split."""
    split_df = splits.time_holdout(inputs.training_rows(spark, data_dir))
    train_df, _ = splits.get_train_test(split_df)
    scaler = Standardizer(inputCols=ENERGY_PROFILE.features).fit(train_df)
    return scaler.transform(split_df).select(
        "reading_id", "split", *ENERGY_PROFILE.features
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled readings without the measure columns, which splits and folds do not need."""
    readings = inputs.clean(spark, data_dir).drop("meter_id")
    return features.build_training_table(readings, FeatureProfile(POWER, measures=()))
