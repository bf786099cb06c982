"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterwise.columns import (
    MEASURES,
    WEATHER_MEASURES,
    lowercase_columns,
    require_columns,
)

# Times are stored without a time zone. Declaring them as timestamps reads them as UTC.
SCHEMAS = {
    "meter_readings": (
        "reading_id bigint, meter_id bigint, received_at timestamp, date_text string, "
        "time_text string, " + ", ".join(f"{name} string" for name in MEASURES)
    ),
    "reading_files": (
        "file_id bigint, meter_id bigint, landed_at timestamp, file_name string, file_text string"
    ),
    "meters": "meter_id bigint, respondent string, station_id bigint",
    "demand_responses": "response_id bigint, fetched_at timestamp, status_code int, payload string",
    "weather_readings": (
        "observation_id bigint, station_id bigint, period timestamp, "
        + ", ".join(f"{name} double" for name in WEATHER_MEASURES)
    ),
    "classifier_scores": (
        "score_id bigint, model_name string, fold int, scored_at timestamp, actual int, "
        "score double"
    ),
    "regressor_scores": (
        "prediction_id bigint, run_id bigint, model_family string, actual double, prediction double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema.

    Raises an error if a column is missing; the Parquet reader would otherwise fill it with nulls.
    """
    path = table_path(data_dir, table_name)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    require_columns(lowercase_columns(spark.read.parquet(path)), schema.names)
    return spark.read.schema(schema).parquet(path)


def choose_parse_partitions(df: DataFrame) -> int:
    """Choose the partition count for parsing: one per split, or more if most cores would be idle.

    Large tables already have enough splits, and a single-split table is not worth repartitioning.
    """
    n_splits = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(n_cores, 4 * n_splits) if 1 < n_splits <= n_cores // 2 else n_splits


def repartition_for_parsing(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition by ``id_column`` if :func:`choose_parse_partitions` suggests more partitions."""
    n_partitions = choose_parse_partitions(df)
    return (
        df.repartition(n_partitions, id_column)
        if n_partitions > df.rdd.getNumPartitions()
        else df
    )
