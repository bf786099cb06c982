"""Sums, cross-products and pairwise correlations of numeric columns."""

import math
import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.numeric import clamp, is_finite

_ORIGIN_SAMPLE_ROWS = 101

# Statistics needed to correlate columns a and b, computed over rows where both are finite.
_PAIR_STATS = (
    *("n", "sum_ab"),
    *("sum_a", "sum_aa", "least_a", "greatest_a"),
    *("sum_b", "sum_bb", "least_b", "greatest_b"),
)


def estimate_column_centers(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Estimate the center of each column as the median of a small sample.

    Covariance is shift-invariant, but centering avoids precision loss in sums of squares (e.g. for
    a voltage of 240 +/- 3). Unlike the mean, this estimate does not require a full table scan.
    """
    sample_rows = df.select(*columns).take(_ORIGIN_SAMPLE_ROWS)
    finite_values = [
        [
            row[name]
            for row in sample_rows
            if row[name] is not None and math.isfinite(row[name])
        ]
        for name in columns
    ]
    return [float(statistics.median_low(values or [0.0])) for values in finite_values]


def cross_products(
    df: DataFrame, columns: Sequence[str], centers: Sequence[float], group: Column
) -> DataFrame:
    """Aggregate the deviations of ``columns`` from ``centers`` for each ``group``.

    Returns the row count ``n``, the per-column arrays ``sums``, ``least`` and ``greatest``, and
    the square matrix ``products``.
    """
    names = [f"_deviation_{index}" for index in range(len(columns))]
    deviations_df = df.select(
        group.alias("group"),
        *(
            (F.col(c) - center).alias(name)
            for c, center, name in zip(columns, centers, names)
        ),
    )
    # Order the operands so that symmetric entries share an expression and Spark computes it once.
    matrix_sql = ", ".join(
        f"array({', '.join(f'sum({min(a, b)} * {max(a, b)})' for b in names)})"
        for a in names
    )
    return deviations_df.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*map(F.sum, names)).alias("sums"),
        F.expr(f"array({matrix_sql})").alias("products"),
        F.array(*map(F.min, names)).alias("least"),
        F.array(*map(F.max, names)).alias("greatest"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair over the ``n`` rows where both are finite.

    ``r`` is null if either column is constant in those rows.
    """
    n_cols = len(columns)
    # Include every pair so that the matrix is complete even when the input is empty.
    all_pairs_df = df.sparkSession.range(n_cols * n_cols, numPartitions=1).toDF("pair")
    partial_df = _pairwise_sums(df, columns).unionByName(
        all_pairs_df, allowMissingColumns=True
    )
    n = F.sum("n")

    def comoment(first: str, second: str) -> Column:
        correction = F.try_divide(F.sum(f"sum_{first}") * F.sum(f"sum_{second}"), n)
        return F.sum(f"sum_{first}{second}") - correction

    def has_variance(side: str) -> Column:
        return F.min(f"least_{side}") < F.max(f"greatest_{side}")

    r = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    correlations_df = partial_df.groupBy("pair").agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.when(
            has_variance("a") & has_variance("b") & is_finite(r), clamp(r, -1.0, 1.0)
        ).alias("r"),
    )
    names, pair = F.lit(list(columns)), F.col("pair")
    return correlations_df.select(
        names[F.floor(pair / n_cols)].alias("variable_a"),
        names[pair % n_cols].alias("variable_b"),
        "n",
        "r",
    )


def _pairwise_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute partial :data:`_PAIR_STATS`, with one row per column ``pair`` and Arrow batch.

    The number of statistics is quadratic in the column count. As SQL aggregates they exceed
    codegen limits at just eleven columns, whereas as matrix products they are cheap.
    """
    centers = np.array(estimate_column_centers(df, columns))
    n_cols = len(columns)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            stats = [
                matrix.ravel()
                for matrix in _compute_pair_stats(values - centers[:, None])
            ]
            yield pa.record_batch(
                [np.arange(n_cols * n_cols), *stats], ["pair", *_PAIR_STATS]
            )

    schema = ", ".join(["pair long", *(f"{name} double" for name in _PAIR_STATS)])
    doubles_df = df.select(*(F.col(name).cast("double") for name in columns))
    return doubles_df.mapInArrow(aggregate_batches, schema)


def _compute_pair_stats(deviations: np.ndarray) -> list[np.ndarray]:
    """Compute a square matrix for each of :data:`_PAIR_STATS` from an (n_cols, n_rows) array."""
    finite_mask = np.isfinite(deviations)
    zero_filled = np.where(finite_mask, deviations, 0.0)
    indicators = finite_mask.astype(float)
    nan_filled = np.where(finite_mask, deviations, np.nan)

    def sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("an,bn->ab", left, right)

    def compute_extrema(op: np.ufunc, initial: float) -> np.ndarray:
        return np.stack(
            [op.reduce(nan_filled, 1, initial=initial, where=b) for b in finite_mask],
            axis=1,
        )

    stats_a = [
        sum_products(zero_filled, indicators),
        sum_products(zero_filled * zero_filled, indicators),
        compute_extrema(np.fmin, np.inf),
        compute_extrema(np.fmax, -np.inf),
    ]
    sum_ab = sum_products(zero_filled, zero_filled)
    # Use identical sums in the numerator and denominator so that self-correlation is exactly 1.
    np.fill_diagonal(sum_ab, stats_a[1].diagonal())
    return [
        sum_products(indicators, indicators),
        sum_ab,
        *stats_a,
        *(matrix.T for matrix in stats_a),
    ]
