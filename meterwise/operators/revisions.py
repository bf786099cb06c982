"""Deduplication and upserts for records that are resent, corrected or revised.

The latest version is kept regardless of batch order, and merges are idempotent, so stored tables
can safely ingest overlapping or replayed batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.columns import METER_KEY
from meterwise.functions.clock import date_of
from meterwise.operators.series import daily_means
from meterwise.sources.storage import cached
from meterwise.sources.stored_table import StoredTable

READING_KEY = (*METER_KEY, "ts")
# Version columns: among rows with the same key, the one with the greatest values is the latest.
READING_VERSION = ("received_at", "reading_id")
DEMAND_VERSION = ("fetched_at", "response_id", "item_no")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*df.columns)


def latest_readings(
    readings: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the last one received."""
    return get_latest_records(readings, keys, READING_VERSION)


def get_latest_demand(feed: DataFrame) -> DataFrame:
    """Return the last fetched row for each non-null region and day, even if its value is null."""
    valid_df = feed.filter(F.col("respondent").isNotNull())
    return get_latest_records(valid_df, ["respondent", "period"], DEMAND_VERSION)


def upsert_readings(table: StoredTable, batch: str, readings: DataFrame) -> None:
    """Upsert clean readings into a table of current readings."""
    table.upsert(batch, readings, READING_KEY, latest_readings)


def upsert_demand(table: StoredTable, batch: str, feed: DataFrame) -> None:
    """Upsert feed rows into a table of current demand."""
    table.merge(
        batch, feed, lambda stored, new: get_latest_demand(stored.unionByName(new))
    )


def refresh_daily_means(
    means: StoredTable, current: StoredTable, batch: str, readings: DataFrame
) -> None:
    """Upsert readings into ``current`` and recompute the affected meter-days in ``means``."""
    if means.has_batch(batch):
        return
    join_keys = [*METER_KEY, "day"]
    with cached(readings.withColumn("day", date_of("ts"))) as incoming_df:
        upsert_readings(current, batch, incoming_df.drop("day"))
        affected_df = current.read_around(incoming_df).withColumn("day", date_of("ts"))
        incoming_keys_df = incoming_df.select(*join_keys).distinct()
        updates_df = daily_means(affected_df).join(
            incoming_keys_df, join_keys, "left_semi"
        )
        means.merge(
            batch,
            updates_df,
            lambda old, new: old.join(new, join_keys, "left_anti").unionByName(new),
        )
