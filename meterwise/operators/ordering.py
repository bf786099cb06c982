"""Skew-tolerant running aggregates over ordered groups.

A window processes each group in a single task. That works for a typical meter, but not for one
that sends a third of all readings, or for a global ordering. Skewed groups are therefore
range-partitioned into blocks: the window runs within each block, and a small summary table supplies
the aggregates of preceding blocks. All other groups use a regular window with a single shuffle.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from meterwise.columns import METER_KEY, TIME_ORDER
from meterwise.session import get_shuffle_partitions
from meterwise.sources.storage import checkpoint, checkpoint_to_parquet

# Session config: groups with at most this many rows are never split.
SPLIT_GROUP_ROWS_KEY = "spark.meterwise.splitGroupRows"
_DEFAULT_SPLIT_GROUP_ROWS = 100_000
# Upper bound on the average task size, as a multiple of the target size.
_MAX_TASK_LOAD_FACTOR = 5


def get_group_split_threshold(df: DataFrame) -> int:
    """Return the row count above which a group may be split across tasks."""
    return int(
        df.sparkSession.conf.get(SPLIT_GROUP_ROWS_KEY, str(_DEFAULT_SPLIT_GROUP_ROWS))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    largest_group: int | None = None,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Each mapping is from output column name to input expression: ``sum_before`` sums the preceding
    rows (0 for the first row), ``last_before`` takes the last preceding non-null value, and
    ``total`` sums the whole group. ``order_by`` must be unique within a group.

    An initial pass counts rows per group to detect skew. Set ``counted_on`` to run it on a cheaper
    DataFrame with a similar key distribution, such as the unparsed source. The pass is skipped if
    the ``largest_group`` size is given and does not exceed the split threshold.
    """
    aggs = (dict(sum_before or {}), dict(last_before or {}), dict(total or {}))
    keyed_df = df.withColumn("_group", F.struct(F.lit(0), *keys))
    skip_skew_check = (
        largest_group is not None and largest_group <= get_group_split_threshold(df)
    )
    is_skewed = (
        None
        if skip_skew_check
        else _build_skew_condition(df if counted_on is None else counted_on, keys)
    )
    partition_by = list(keys) or ["_group"]
    if is_skewed is None:
        return _with_window_aggregates(keyed_df, partition_by, order_by, *aggs).drop(
            "_group"
        )
    non_skewed_df = _with_window_aggregates(
        keyed_df.filter(~is_skewed), partition_by, order_by, *aggs
    )
    # Checkpoint first so that sampling the range boundaries does not recompute the skewed rows.
    skewed_df = _with_blockwise_aggregates(
        checkpoint_to_parquet(keyed_df.filter(is_skewed)), keys, order_by, *aggs
    )
    return non_skewed_df.unionByName(skewed_df).drop("_group")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "seq",
    largest_group: int | None = None,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, as a long."""
    increments = {output_col: F.lit(1)}
    numbered_df = with_running_aggregates(
        df,
        keys,
        order_by,
        sum_before=increments,
        largest_group=largest_group,
        counted_on=counted_on,
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = METER_KEY,
    order_by: Sequence[str] = TIME_ORDER,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill nulls within each group and count each row's filled values in ``n_filled``."""
    last_known = {f"_known_{name}": F.col(name) for name in columns}
    fill_flags = [
        F.col(name).isNull() & F.col(f"_known_{name}").isNotNull() for name in columns
    ]
    return (
        with_running_aggregates(
            df, keys, order_by, last_before=last_known, counted_on=counted_on
        )
        .withColumn("n_filled", sum(flag.cast("int") for flag in fill_flags))
        .withColumns({name: F.coalesce(name, f"_known_{name}") for name in columns})
        .drop(*last_known)
    )


def repartition_and_isolate_skew(
    df: DataFrame, keys: Sequence[str], cells_per_row: int, cells_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed groups repartitioned by ``keys``, and the skewed groups or ``None``.

    Each row is weighted by ``cells_per_row``, its size after unpivoting. The partition count scales
    with the input, targeting ``cells_per_task``. Later per-group aggregates and windows need no
    further shuffle. Skewed groups keep their existing partitioning.
    """
    observation = Observation()
    df = checkpoint(
        df.observe(observation, (F.count("*") * cells_per_row).alias("cells"))
    )
    n_partitions = _choose_shuffle_partitions(
        df.sparkSession, math.ceil(observation.get["cells"] / cells_per_task)
    )
    cells_df = df.select(
        *keys, F.explode(F.array_repeat(F.lit(0), cells_per_row)).alias("_cell")
    )
    is_skewed = _build_skew_condition(cells_df, keys)
    if is_skewed is None:
        return df.repartition(n_partitions, *keys), None
    return df.filter(~is_skewed).repartition(n_partitions, *keys), df.filter(is_skewed)


def _choose_shuffle_partitions(spark: SparkSession, target: int) -> int:
    """Choose a shuffle partition count, given the ``target`` count for the reduce side.

    Above the bypass merge threshold, each map task buffers and sorts its entire output. That cost
    is only justified when reduce tasks would otherwise be several times their target size.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        get_shuffle_partitions(spark),
        min(target, bypass_threshold),
        math.ceil(target / _MAX_TASK_LOAD_FACTOR),
    )


def _build_skew_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching rows in skewed groups, or return ``None`` if there is no skew.

    A single integral key is compared without hashing to allow predicate pushdown.
    """
    is_integral_key = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, IntegralType
    )
    key_expr = F.col(keys[0]) if is_integral_key else F.xxhash64(F.lit(0), *keys)
    skewed_values = _find_skewed_values(df, key_expr)
    if not skewed_values:
        return None
    is_skewed = key_expr.isNotNull() & key_expr.isin(
        [v for v in skewed_values if v is not None]
    )
    return is_skewed | key_expr.isNull() if None in skewed_values else is_skewed


def _find_skewed_values(df: DataFrame, key_expr: Column) -> list[int | None]:
    """Collect key values with more rows than both the split threshold and an average partition.

    There are always fewer such values than shuffle partitions.
    """
    counts_df = df.groupBy(key_expr.alias("value")).count()
    avg_partition_rows = counts_df.agg(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    threshold = F.greatest(avg_partition_rows, F.lit(get_group_split_threshold(df)))
    return [row.value for row in counts_df.filter(F.col("count") > threshold).collect()]


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_window_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: dict[str, Column],
    last_values: dict[str, Column],
    totals: dict[str, Column],
) -> DataFrame:
    preceding = _preceding_rows_window(partition_by, order_by)
    unbounded = preceding.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: F.coalesce(F.sum(value).over(preceding), F.lit(0))
            for name, value in sums.items()
        }
        | {
            name: F.last(value, ignorenulls=True).over(preceding)
            for name, value in last_values.items()
        }
        | {name: F.sum(value).over(unbounded) for name, value in totals.items()}
    )


def _with_blockwise_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: dict[str, Column],
    last_values: dict[str, Column],
    totals: dict[str, Column],
) -> DataFrame:
    n_blocks = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled. Checkpoint to keep them stable for both consumers and on retry.
    partitioned_df = df.repartitionByRange(n_blocks, *keys, *order_by)
    blocks_df = checkpoint(partitioned_df.withColumn("_block", F.spark_partition_id()))
    sort_key = F.struct(*order_by)
    summaries_df = blocks_df.groupBy("_group", "_block").agg(
        *(F.sum(value).alias(name) for name, value in (sums | totals).items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in last_values.items()
        ),
    )
    summary_aggs = (
        {name: F.col(name) for name in aggs} for aggs in (sums, last_values, totals)
    )
    # Small enough to broadcast: one row per (group, block), under twice the shuffle partition count.
    carryover_df = _with_window_aggregates(
        summaries_df, ["_group"], ["_block"], *summary_aggs
    ).select(
        "_group", "_block", F.struct(*sums, *last_values, *totals).alias("_carried")
    )
    carryover = F.col("_carried")
    # The window's own hash partitioning would give some tasks several blocks and others none.
    balanced_df = blocks_df.repartitionById(n_blocks, "_block")
    return (
        _with_window_aggregates(
            balanced_df, ["_block", *keys], order_by, sums, last_values, {}
        )
        .join(F.broadcast(carryover_df), ["_group", "_block"])
        .withColumns(
            {name: F.col(name) + carryover[name] for name in sums}
            | {name: F.coalesce(name, carryover[name]) for name in last_values}
            | {name: carryover[name] for name in totals}
        )
        .drop("_block", "_carried")
    )
