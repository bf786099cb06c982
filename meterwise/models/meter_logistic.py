"""Per-meter logistic regression that predicts whether consumption exceeds the meter's mean.

Each regular-sized meter is fitted in a single task. For meters too large for that, Spark aggregates
the derivatives once per iteration for all such meters together, and only the aggregates are sent to
the task that performs the Newton step.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.columns import POWER
from meterwise.functions.arrays import lists_to_matrix
from meterwise.functions.numeric import TOLERANCE, mean
from meterwise.models.logistic import (
    MAX_ITERATIONS,
    Newton,
    derivative_sums,
    design_row,
    fit_arrays,
)
from meterwise.operators.features import ENERGY_PROFILE, with_time_features
from meterwise.operators.ordering import get_group_split_threshold
from meterwise.session import SEED, get_shuffle_partitions
from meterwise.sources.storage import (
    MAX_BROADCAST_ROWS,
    apply_broadcast_hint,
    checkpoint,
    checkpoint_to_parquet,
)

# About 150 MB of features, or nearly four years of one-minute readings for a single meter.
_MAX_TASK_ROWS = 2_000_000
_N_WEIGHTS = 1 + len(ENERGY_PROFILE.features)
_STATE_SCHEMA = "meter_id long, weights array<double>, trial array<double>, objective double, done boolean"


def fit_meter_models(
    readings_df: DataFrame, max_lookup_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Fit cleaned readings and return one row per meter, with a model if it has both classes.

    ``status`` is 'ok', 'one_class', or 'not_converged' if the fit reached the iteration limit.
    """
    required_cols = ("meter_id", POWER, *ENERGY_PROFILE.features)
    readings_df = checkpoint_to_parquet(
        with_time_features(readings_df).select(*required_cols)
    )
    meter_stats_df = checkpoint(
        readings_df.groupBy("meter_id").agg(
            F.count("*").alias("n_readings"),
            mean(POWER).alias("threshold"),
            (F.max(POWER) - mean(POWER) > TOLERANCE).alias("has_both"),
            F.array(*map(mean, ENERGY_PROFILE.features)).alias("centre"),
        )
    )
    centered_features = [
        F.col(name) - F.col("centre")[i]
        for i, name in enumerate(ENERGY_PROFILE.features)
    ]
    is_high = F.col(POWER) - F.col("threshold") > TOLERANCE
    n_meters, n_rows = meter_stats_df.agg(
        F.count("*"), F.coalesce(F.sum("n_readings"), F.lit(0))
    ).first()
    rows_per_partition = n_rows // get_shuffle_partitions(readings_df.sparkSession)
    task_row_limit = max(
        get_group_split_threshold(readings_df), min(rows_per_partition, _MAX_TASK_ROWS)
    )

    def build_training_data(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        joined_df = df.join(lookup_df, "meter_id").where("has_both")
        return joined_df.withColumns(
            {"x": design_row(centered_features), "y": is_high.cast("int")}
        )

    # Each large meter exceeds the task row limit, so there are few enough to broadcast. This keeps
    # their rows out of the shuffle join that is used when there are very many meters.
    large_meters_df = meter_stats_df.where(F.col("n_readings") > task_row_limit)
    regular_readings_df = readings_df.join(
        F.broadcast(large_meters_df), "meter_id", "left_anti"
    )
    train_df = build_training_data(
        regular_readings_df,
        apply_broadcast_hint(meter_stats_df, n_meters, max_lookup_rows),
    )
    fits_df = _fit_per_group(train_df)
    if not large_meters_df.where("has_both").isEmpty():
        large_train_df = build_training_data(readings_df, F.broadcast(large_meters_df))
        sample_df = large_train_df.where(
            F.rand(SEED) * F.col("n_readings") < get_group_split_threshold(readings_df)
        )
        warm_start_df = large_meters_df.where("has_both").join(
            _fit_per_group(sample_df), "meter_id", "left"
        )
        fits_df = fits_df.unionByName(_fit_distributed(large_train_df, warm_start_df))
        train_df = train_df.unionByName(large_train_df)

    coefficients = F.slice("weights", 2, _N_WEIGHTS - 1)
    centering_offset = sum(
        coefficients[i] * F.col("centre")[i] for i in range(_N_WEIGHTS - 1)
    )
    high_counts_df = train_df.groupBy("meter_id").agg(F.sum("y").alias("n_high"))
    status = F.when(F.col("done"), "ok").when(F.col("has_both"), "not_converged")
    status = status.otherwise("one_class")
    return (
        meter_stats_df.join(high_counts_df, "meter_id", "left")
        .join(fits_df, "meter_id", "left")
        .select(
            "meter_id",
            status.alias("status"),
            "n_readings",
            F.coalesce("n_high", F.lit(0)).alias("n_high"),
            "threshold",
            "objective",
            (F.col("weights")[0] - centering_offset).alias("intercept"),
            coefficients.alias("coefficients"),
        )
    )


def _fit_per_group(train_df: DataFrame) -> DataFrame:
    def fit_meter(key: tuple, table: pa.Table) -> pa.Table:
        state = fit_arrays(
            lists_to_matrix(table["x"], _N_WEIGHTS), table["y"].to_numpy()
        )
        return pa.Table.from_pylist([{"meter_id": key[0].as_py(), **state._asdict()}])

    partitioned_df = train_df.select("meter_id", "x", "y").repartition(
        get_shuffle_partitions(train_df.sparkSession), "meter_id"
    )
    return partitioned_df.groupBy("meter_id").applyInArrow(fit_meter, _STATE_SCHEMA)


def _fit_distributed(train_df: DataFrame, warm_start_df: DataFrame) -> DataFrame:
    """Run Newton's method on each meter's full data, starting from ``weights`` fitted on a sample."""

    def advance_state(row: tuple) -> tuple:
        state = Newton(row.weights, row.trial, row.objective)
        return row.meter_id, *state.advance(row.loss, row.gradient, row.hessian)

    def apply_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(map(advance_state, batch.itertuples())) for batch in batches
        )

    weights = F.coalesce("weights", F.lit([0.0] * _N_WEIGHTS))
    initial_cols = (
        F.lit(value).alias(name)
        for name, value in Newton(weights, weights)._asdict().items()
    )
    states_df = checkpoint(warm_start_df.select("meter_id", *initial_cols))
    converged_df = states_df.limit(0)
    for _ in range(MAX_ITERATIONS):
        if states_df.isEmpty():
            break
        trials_df = F.broadcast(states_df)
        derivatives_df = derivative_sums(
            train_df.join(trials_df, "meter_id"), ["meter_id"], _N_WEIGHTS
        )
        updated_df = checkpoint(
            derivatives_df.join(trials_df, "meter_id").mapInPandas(
                apply_newton_step, _STATE_SCHEMA
            )
        )
        converged_df = converged_df.unionByName(updated_df.where("done"))
        states_df = updated_df.where(~F.col("done"))
    return converged_df.unionByName(states_df)
