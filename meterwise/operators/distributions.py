"""Exact summary statistics, histograms, density curves and box plots.

All are derived from :func:`value_counts`, which scans the input once. Meters report at a fixed
precision, so the counts are usually far smaller than the readings. Even at high cardinality they
are ranked in blocks and never collected into a single partition.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.numeric import TOLERANCE, clamp, is_finite, mean
from meterwise.operators.ordering import (
    repartition_and_isolate_skew,
    with_running_aggregates,
)
from meterwise.sources.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")

WHISKER_IQR_FACTOR = 1.5
DENSITY_POINTS = 200
_MIN_DENSITY = 1e-12
# Distance in bandwidths at which a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
# Target number of values per task when summarizing whole groups. All of them may be distinct.
_CELLS_PER_TASK = 500_000


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Count rows (``weight``) per key, ``variable`` and ``value``, including nulls.

    The result is checkpointed for reuse, unless it will be summarized ``in_place``.
    """
    unpivoted = df.select(
        *keys, F.posexplode(_as_doubles(columns)).alias("place", "value")
    )
    aggregated = unpivoted.groupBy(*keys, "place", "value").agg(
        F.count("*").alias("weight")
    )
    if not keys:
        # Add zero-weight rows so that every variable appears even if the input is empty.
        placeholders = df.sparkSession.range(len(columns), numPartitions=1)
        aggregated = aggregated.union(placeholders.selectExpr("int(id)", "NULL", "0"))
    variable = F.lit(list(columns))[F.col("place")].alias("variable")
    counts = aggregated.select(*keys, variable, "value", "weight")
    return counts if in_place else checkpoint(counts)


def summarize(
    counts: DataFrame, keys: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Compute ``n_rows`` and exact :data:`STATISTICS` per key and variable from value counts.

    Statistics use only finite values. Quartiles are linearly interpolated, and ``std`` is the
    sample standard deviation. Set ``in_place`` to skip skew detection if each key fits in one task.
    """
    group_cols = [*keys, "variable"]
    value = F.when(is_finite("value"), F.col("value"))
    weight = F.when(is_finite("value"), F.col("weight")).otherwise(0)
    ranked = with_running_aggregates(
        counts,
        group_cols,
        ["value"],
        sum_before={"below": weight},
        total={"n": weight, "total": weight * value},
        largest_group=0 if in_place else None,
    )
    n = F.col("n")
    average = F.try_divide(F.col("total"), n)
    min_value, max_value = F.min(value), F.max(value)
    sum_squares = F.when(min_value == max_value, 0.0).otherwise(
        F.sum(weight * (value - average) ** 2)
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, value))

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*group_cols, "n").agg(
        clamp(F.first(average), min_value, max_value).alias("mean"),
        F.when(n > 1, F.sqrt(sum_squares / (n - 1))).alias("std"),
        min_value.alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        max_value.alias("max_value"),
        F.sum("weight").alias("n_rows"),
    )


def summarize_groups(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`value_counts` and :func:`summarize` to each group of ``keys``.

    Small groups have few repeated values, so the counts can be larger than the input. The input
    rows are shuffled instead, and each task counts and ranks a bounded partition in one stage.
    """
    projected = df.select(*keys, *(name for name in columns if name not in keys))
    unskewed, skewed = repartition_and_isolate_skew(
        projected, keys, len(columns), _CELLS_PER_TASK
    )
    summary = summarize(
        value_counts(unskewed, columns, keys, in_place=True), keys, in_place=True
    )
    if skewed is None:
        return summary
    return summary.unionByName(summarize(value_counts(skewed, columns, keys), keys))


def summarize_approx(
    df: DataFrame, columns: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Compute :data:`STATISTICS` in one pass, with quartile rank error at most ``1 / accuracy``."""
    summaries = [
        F.struct(
            F.lit(name).alias("variable"),
            F.count(name).alias("n"),
            mean(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.percentile_approx(name, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .withColumns(
            {name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)}
        )
        .select("variable", *STATISTICS)
    )


class Distributions:
    """Builds chart data for numeric columns from one shared set of value counts."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._rows = df
        self._columns = list(columns)
        self._counts = value_counts(df, columns)

    @cached_property
    def _figures(self) -> DataFrame:
        """Statistics and chart parameters. One row per column, so always safe to broadcast."""
        n = F.col("n")
        span = F.col("max_value") - F.col("min_value")
        iqr = F.col("q3") - F.col("q1")
        # Use the smaller of the Sturges and Freedman-Diaconis bin widths, with the latter bounded
        # below by half the square-root rule's width.
        width = F.least(
            span / (F.log2(n) + 1),
            F.greatest(2 * iqr / F.cbrt(n), span / (2 * F.sqrt(n))),
        )
        n_bins = F.when(span > 0, F.ceil(span / width - TOLERANCE)).when(n > 0, 1)
        stats = summarize(self._counts).withColumns(
            {
                "n_bins": n_bins.cast("int"),
                "first_edge": F.col("min_value") - F.when(span > 0, 0.0).otherwise(0.5),
                "bin_width": F.when(span > 0, span / n_bins).otherwise(1.0),
                "bandwidth": F.col("std") * F.pow(n, -0.2),
                "low_fence": F.col("q1") - WHISKER_IQR_FACTOR * iqr,
                "high_fence": F.col("q3") + WHISKER_IQR_FACTOR * iqr,
            }
        )
        return checkpoint(stats)

    def histogram(self) -> DataFrame:
        """Return auto-sized equal-width bins, including empty ones. The last is right-closed."""
        first_edge = F.col("first_edge")
        width = F.col("bin_width")
        bin_index = F.col("bin")
        last_bin = F.col("n_bins") - 1
        value_bin = F.least(
            last_bin, F.floor((F.col("value") - first_edge) / width + TOLERANCE)
        )
        bin_counts = (
            self._values()
            .groupBy("variable", value_bin.cast("int").alias("bin"))
            .agg(F.sum("weight").alias("bin_count"))
        )
        bins = self._figures.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), last_bin))
        )
        return bins.join(bin_counts, ["variable", "bin"], "left").select(
            "variable",
            "bin",
            (first_edge + bin_index * width).alias("bin_low"),
            (first_edge + (bin_index + 1) * width).alias("bin_high"),
            F.coalesce("bin_count", F.lit(0)).alias("bin_count"),
        )

    def density(self, n_points: int = DENSITY_POINTS) -> DataFrame:
        """Compute a Gaussian KDE with Scott's bandwidth, also ``scaled`` to histogram counts."""
        min_value = F.col("min_value")
        bandwidth = F.col("bandwidth")
        last_index = n_points - 1
        span = F.col("max_value") - min_value
        x = min_value + F.col("point") * span / last_index

        def to_grid_index(value: Column) -> Column:
            return clamp((value - min_value) / span * last_index, 0, last_index).cast(
                "int"
            )

        radius = _KERNEL_CUTOFF * bandwidth
        grid_indices = F.sequence(
            to_grid_index(F.col("value") - radius),
            to_grid_index(F.col("value") + radius),
        )
        distance = (x - F.col("value")) / bandwidth
        kernel_sums = (
            self._values()
            .filter(bandwidth > 0)
            .withColumn("point", F.explode(grid_indices))
            .groupBy("variable", "point")
            .agg(
                F.sum(F.col("weight") * F.exp(-0.5 * distance * distance)).alias("mass")
            )
        )
        raw_density = F.col("mass") / (F.col("n") * bandwidth * math.sqrt(math.tau))
        density = F.when(raw_density >= _MIN_DENSITY, raw_density).otherwise(0.0)
        return (
            self._figures.filter(bandwidth > 0)
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last_index))))
            .join(kernel_sums, ["variable", "point"], "left")
            .select(
                "variable",
                "point",
                x.alias("x"),
                density.alias("density"),
                (density * F.col("n") * F.col("bin_width")).alias("scaled"),
            )
        )

    def box(self) -> DataFrame:
        """Compute quartiles, whiskers (the extreme values within the fences) and outlier counts."""
        inlier = F.when(_outlier_side().isNull(), F.col("value"))
        extremes = (
            self._values()
            .groupBy("variable")
            .agg(
                F.min(inlier).alias("least"),
                F.max(inlier).alias("greatest"),
                F.sum(F.when(inlier.isNull(), F.col("weight"))).alias("n_outliers"),
            )
        )
        return self._figures.join(extremes, "variable", "left").select(
            "variable",
            "n",
            *QUARTILES,
            F.least("least", "q1").alias("whisker_low"),
            F.greatest("greatest", "q3").alias("whisker_high"),
            F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
        )

    def outliers(self, id_columns: Sequence[str]) -> DataFrame:
        """Return each value outside the IQR fences, with its ``id_columns`` and ``side``."""
        fences = {row.variable: row for row in self._figures.collect()}
        unpivoted = self._rows.select(
            *id_columns,
            F.posexplode(_as_doubles(self._columns)).alias("place", "value"),
        )

        def lookup_fence(field: str) -> Column:
            values = [
                fences[name][field] if name in fences else None
                for name in self._columns
            ]
            return F.lit(values).cast("array<double>")[F.col("place")]

        return (
            unpivoted.withColumns(
                {name: lookup_fence(name) for name in ("low_fence", "high_fence")}
            )
            .select(
                *id_columns,
                F.lit(self._columns)[F.col("place")].alias("variable"),
                "value",
                _outlier_side().alias("side"),
            )
            .filter(is_finite("value") & F.col("side").isNotNull())
        )

    def _values(self) -> DataFrame:
        return self._counts.filter(is_finite("value")).join(
            F.broadcast(self._figures), "variable"
        )


def _as_doubles(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("double") for name in columns))


def _outlier_side() -> Column:
    value = F.col("value")
    return F.when(F.col("low_fence") - value > TOLERANCE, "low").when(
        value - F.col("high_fence") > TOLERANCE, "high"
    )
