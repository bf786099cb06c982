"""Helpers for reading documents, identifying rows and materializing intermediate results."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.sources.storage import broadcast_if_small, new_scratch_path
from meterwise.sources.tables import table_path

Value = TypeVar("Value")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_hash() -> Column:
    """Hash id and text, for use with ``doc_id`` to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the id string's CRC-32 assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id`` and ``row_hash``."""
    keys_df = broadcast_if_small(
        excluded_df.select(F.struct("doc_id", "row_hash").alias("key"))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row_hash")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return keyed_docs.join(keys_df, "key", "left_anti").select("row.*")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class CachedBroadcast(Generic[Value]):
    """A bounded-size broadcast that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it pickles classes by value, so executors do not need this package.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
