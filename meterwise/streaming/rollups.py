"""Streaming jobs that maintain running aggregates.

Each micro-batch is aggregated and merged into the stored totals exactly once. The totals are kept
in a table rather than in streaming state, so there is no watermark to drop or delay rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import POWER
from meterwise.functions.clock import HOUR, date_of, floor_time
from meterwise.operators import cleaning, metrics
from meterwise.operators.revisions import DEMAND_VERSION
from meterwise.sources.feed import flatten_responses
from meterwise.sources.storage import cached
from meterwise.sources.stored_table import StoredTable
from meterwise.sources.tables import read_table
from meterwise.streaming.runner import N_BATCHES, StreamingJob


def stream_hourly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
    lateness_hours: int = 24,
) -> DataFrame:
    """Maintain ``hourly_means`` per meter, routing late-arriving rows to ``late_readings``.

    Lateness is measured from a reading's ``ts`` to its ``received_at``, so it does not depend on
    processing order.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    readings_df = cleaning.clean(job.source("meter_readings"))
    delay_micros = F.unix_micros("received_at") - F.unix_micros("ts")
    is_late = delay_micros > lateness_hours * HOUR * 1_000_000

    def select_on_time(df: DataFrame) -> DataFrame:
        return df.filter(~is_late).select(
            "meter_id",
            floor_time("ts", HOUR).alias("hour_start"),
            F.lit(1).alias("n_readings"),
            F.col(POWER).alias("total_power"),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("meter_id", "hour_start").agg(*_power_aggregates())

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            late_table.append(batch_id, batch_df.filter(is_late))
            _merge_totals(hourly_table, batch_id, select_on_time(batch_df), aggregate)

    late_table = job.table("late_readings", readings_df, "received_at")
    hourly_table = job.table(
        "hourly_means", aggregate(select_on_time(readings_df)), "hour_start"
    )
    job.on_batch("hourly_means", readings_df, process_batch)
    job.run()
    return hourly_table.read().drop("total_power")


def stream_demand_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain ``region_days``, which holds each region's daily consumption and latest demand.

    Readings and feed responses are merged into the same rows, so either can arrive first.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    regions_df = read_table(spark, data_dir, "meters").selectExpr(
        "meter_id", "respondent AS region"
    )
    consumption_df = cleaning.clean(job.source("meter_readings")).select(
        "meter_id",
        date_of("ts").alias("day"),
        F.lit(1).alias("n_readings"),
        F.col(POWER).alias("total_power"),
    )
    demand_df = flatten_responses(job.source("demand_responses")).select(
        "respondent",
        date_of("period").alias("day"),
        F.struct(*DEMAND_VERSION, "demand").alias("revision"),
    )
    events_df = consumption_df.unionByName(demand_df, allowMissingColumns=True)

    def aggregate(df: DataFrame, *extra_keys: str) -> DataFrame:
        latest_revision = F.max("revision").alias("revision")
        return df.groupBy("respondent", "day", *extra_keys).agg(
            *_power_aggregates(), latest_revision
        )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Pre-aggregate by meter and day so a high-volume meter cannot skew the join.
        joined_df = aggregate(batch_df, "meter_id").join(regions_df, "meter_id", "left")
        enriched_df = joined_df.withColumn(
            "respondent", F.coalesce("respondent", "region")
        )
        _merge_totals(
            daily_table, batch_id, enriched_df.dropna(subset="respondent"), aggregate
        )

    daily_table = job.table("region_days", aggregate(events_df), "day")
    job.on_batch("region_days", events_df, process_batch)
    job.run()
    daily_df = daily_table.read().filter(F.col("n_readings") > 0)
    return daily_df.select(
        "respondent", "day", "n_readings", "mean_power", "revision.demand"
    )


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain each classifier's confusion matrix in ``daily_counts`` and return daily accuracy.

    Redelivered scores are deduplicated against the ``seen_scores`` table and counted once.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    scores_df = metrics.filter_valid_scores(job.source("classifier_scores")).select(
        "score_id", "model_name", date_of("scored_at").alias("day"), "actual", "score"
    )
    group_keys = ["model_name", "day"]
    seen_table = job.table("seen_scores", scores_df, "day")
    daily_table = job.table(
        "daily_counts", metrics.confusion_counts(scores_df, group_keys), "day"
    )

    def aggregate(counts_df: DataFrame) -> DataFrame:
        cell_sums = (F.sum(name).alias(name) for name in metrics.CONFUSION_CELLS)
        return counts_df.groupBy(*group_keys).agg(*cell_sums)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        new_df = seen_table.append_new(batch_id, batch_df)
        _merge_totals(
            daily_table,
            batch_id,
            metrics.confusion_counts(new_df, group_keys),
            aggregate,
        )

    job.on_batch("daily_counts", scores_df, process_batch)
    job.run()
    return metrics.with_accuracy(daily_table.read())


def _power_aggregates() -> tuple[Column, ...]:
    return (
        F.sum("n_readings").alias("n_readings"),
        (F.sum("total_power") / F.sum("n_readings")).alias("mean_power"),
        F.sum("total_power").alias("total_power"),
    )


def _merge_totals(
    table: StoredTable,
    batch_id: str,
    df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Aggregate ``df`` and merge it into ``table``. ``agg_fn`` must also work on its own output."""
    table.merge(
        batch_id,
        agg_fn(df),
        lambda stored_df, new_df: agg_fn(stored_df.unionByName(new_df)),
    )
