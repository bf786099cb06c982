"""Exact-size train/test splits, cross-validation folds and row limits.

Splitting at an exact position does not require a global sort. Rows are counted per coarse bucket
of the sort key (a day, or the top bits of a seeded hash), and only buckets that contain a split
boundary are ranked. Each row is then assigned to a part by comparing its key with the boundary
keys. The full rows are never shuffled, and the result is independent of the physical layout.

The input is scanned several times, so checkpoint it if it is expensive to compute. ``ids`` must
uniquely identify a row.
"""

import math
import operator
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.clock import epoch_day
from meterwise.operators.ordering import with_row_number
from meterwise.session import SEED
from meterwise.sources.storage import checkpoint

TEST_FRACTION = 0.2
N_FOLDS = 5
DEFAULT_ROW_LIMIT = 50_000

_READING_ID = ("reading_id",)
_HASH_BUCKET_BITS = 10
# Limit on (stratum, bucket) pairs: ample for a class label, far too low for a continuous measure.
_MAX_BUCKETS = 1_000_000

# Maps the row count of each stratum to the sizes of that stratum's consecutive parts.
PartSizes = Callable[[dict[Hashable, int]], dict[Hashable, list[int]]]


@dataclass(frozen=True)
class _BucketedOrder:
    """A total ordering of rows by ``key``, with a coarse ``bucket`` that is monotonic in it."""

    bucket: Column
    key: list[Column]

    def key_columns(self) -> dict[str, Column]:
        return {f"_key_{index}": column for index, column in enumerate(self.key)}


def time_holdout(
    rows: DataFrame, test_share: float = TEST_FRACTION, ids: Sequence[str] = _READING_ID
) -> DataFrame:
    """Add ``split``: ``test`` for the latest ``floor(n * test_share)`` rows, else ``train``."""

    def get_sizes(counts):
        test_counts = {
            stratum: math.floor(n * exact(test_share)) for stratum, n in counts.items()
        }
        return _train_test_sizes(counts, test_counts)

    return rows.withColumn(
        "split", _split_name(_part_number(rows, _time_order(ids), get_sizes))
    )


def stratified_split(
    rows: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    label: str = "label",
    ids: Sequence[str] = _READING_ID,
) -> DataFrame:
    """Add ``split``: ``test`` for a random ``ceil(n * test_share)`` rows, else ``train``.

    Test rows are allocated proportionally across labels using the largest remainder method.
    """

    def get_sizes(counts):
        n = sum(counts.values())
        n_test = math.ceil(n * exact(test_share))
        test_counts = {
            stratum: n_test * count // n for stratum, count in counts.items()
        }
        by_remainder = sorted(
            counts, key=lambda stratum: -(n_test * counts[stratum] % n)
        )
        for stratum in by_remainder[: n_test - sum(test_counts.values())]:
            test_counts[stratum] += 1
        return _train_test_sizes(counts, test_counts)

    part_index = _part_number(rows, _random_order(ids, seed, "split"), get_sizes, label)
    return rows.withColumn("split", _split_name(part_index))


def get_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to the ``split`` column."""
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def assign_random_folds(
    rows: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    label: str | None = None,
    ids: Sequence[str] = _READING_ID,
) -> DataFrame:
    """Add a random ``fold``. Sizes differ by at most one, overall and per ``label`` if given."""

    def get_sizes(counts):
        # Allocate round-robin: each stratum starts at the fold where the previous one stopped.
        offsets = [0, *accumulate(counts.values())]
        cumulative_sizes = [_even_sizes(n, n_folds) for n in offsets]
        return {
            stratum: list(map(operator.sub, after, before))
            for stratum, before, after in zip(
                counts, cumulative_sizes, cumulative_sizes[1:]
            )
        }

    return rows.withColumn(
        "fold", _part_number(rows, _random_order(ids, seed, "folds"), get_sizes, label)
    )


def assign_time_folds(
    rows: DataFrame,
    n_folds: int = N_FOLDS,
    label: str | None = None,
    ids: Sequence[str] = _READING_ID,
) -> DataFrame:
    """Add ``fold`` as contiguous time blocks, stratified by ``label`` if given."""

    def get_sizes(counts):
        return {stratum: _even_sizes(n, n_folds) for stratum, n in counts.items()}

    return rows.withColumn(
        "fold", _part_number(rows, _time_order(ids), get_sizes, label)
    )


def get_fold_train_test(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets with ``fold`` held out."""
    return rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)


def cap_earliest(
    rows: DataFrame, n: int = DEFAULT_ROW_LIMIT, ids: Sequence[str] = _READING_ID
) -> DataFrame:
    """Return the ``n`` earliest rows, numbered chronologically in ``seq``."""
    return _take_first_rows(rows, _time_order(ids), n)


def cap_random(
    rows: DataFrame,
    n: int = DEFAULT_ROW_LIMIT,
    seed: int = SEED,
    ids: Sequence[str] = _READING_ID,
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, numbered chronologically in ``seq``."""
    sampled_df = _take_first_rows(rows, _random_order(ids, seed, "cap"), n).drop("seq")
    numbered_df = with_row_number(
        checkpoint(sampled_df), [], ["ts", *ids], largest_group=n
    )
    return numbered_df.select("seq", *rows.columns)


def exact(share: float) -> Fraction:
    """Convert ``share`` to an exact fraction to avoid floating-point error in split sizes."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {share}")
    return Fraction(share).limit_denominator(1_000_000)


def _time_order(ids: Sequence[str]) -> _BucketedOrder:
    return _BucketedOrder(epoch_day("ts"), [F.unix_micros("ts"), *map(F.col, ids)])


def _random_order(ids: Sequence[str], seed: int, salt: str) -> _BucketedOrder:
    """Build a random ordering. ``salt`` keeps same-seed splits, folds and samples independent."""
    row_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *ids)
    return _BucketedOrder(
        F.shiftright(row_hash, 64 - _HASH_BUCKET_BITS), [row_hash, *map(F.col, ids)]
    )


def _even_sizes(n: int, n_parts: int) -> list[int]:
    return [n // n_parts + (part < n % n_parts) for part in range(n_parts)]


def _train_test_sizes(counts: dict, n_test: dict) -> dict[Hashable, list[int]]:
    return {
        stratum: [n - n_test[stratum], n_test[stratum]] for stratum, n in counts.items()
    }


def _split_name(part_index: Column) -> Column:
    return F.when(part_index == 0, "train").otherwise("test")


def _bucket_sizes(
    rows: DataFrame, stratum: Column, order: _BucketedOrder
) -> dict[Hashable, dict]:
    """Collect row counts by stratum and bucket, both in ascending order."""
    counts_df = rows.groupBy(
        stratum.alias("stratum"), order.bucket.alias("bucket")
    ).count()
    counts = counts_df.limit(_MAX_BUCKETS + 1).collect()
    if len(counts) > _MAX_BUCKETS or any(row.stratum is None for row in counts):
        raise ValueError("can only stratify by a class label without nulls")
    sizes = defaultdict(dict)
    for name, bucket, count in sorted(counts):
        sizes[name][bucket] = count
    return sizes


def _locate_position(bucket_sizes: dict[int, int], position: int) -> tuple[int, int]:
    """Map a 0-based ``position`` to its bucket and 1-based row number within that bucket."""
    offsets = [0, *accumulate(bucket_sizes.values())]
    index = bisect_right(offsets, position) - 1
    return list(bucket_sizes)[index], position - offsets[index] + 1


def _part_number(
    rows: DataFrame,
    order: _BucketedOrder,
    get_sizes: PartSizes,
    label: str | None = None,
) -> Column:
    """Build an expression for the 0-based index of the part each row belongs to."""
    stratum = F.col(label) if label else F.lit("all")
    bucket_sizes = _bucket_sizes(rows, stratum, order)
    part_sizes = get_sizes(
        {name: sum(counts.values()) for name, counts in bucket_sizes.items()}
    )
    boundaries = [
        (name, *_locate_position(bucket_sizes[name], position))
        for name, sizes in part_sizes.items()
        for position in accumulate(sizes[:-1])
        if position < sum(sizes)
    ]
    max_bucket_size = max(
        (max(counts.values()) for counts in bucket_sizes.values()), default=0
    )
    keys = (
        _collect_boundary_keys(rows, stratum, order, boundaries, max_bucket_size)
        if boundaries
        else {}
    )
    boundary_flags = (
        (stratum == b[0]) & _is_at_or_after(order.key, keys[b]) for b in boundaries
    )
    return sum((flag.cast("int") for flag in boundary_flags), F.lit(0))


def _collect_boundary_keys(
    rows: DataFrame,
    stratum: Column,
    order: _BucketedOrder,
    boundaries: list[tuple],
    max_bucket_size: int,
) -> dict:
    """Collect the sort key at each boundary, given as (stratum, bucket, row number in bucket)."""
    key_cols = order.key_columns()
    keyed_df = rows.select(
        stratum.alias("stratum"),
        order.bucket.alias("bucket"),
        *(column.alias(name) for name, column in key_cols.items()),
    ).filter(F.col("bucket").isin([bucket for _, bucket, _ in boundaries]))
    boundary_conditions = (
        (F.col("stratum") == name)
        & (F.col("bucket") == bucket)
        & (F.col("seq") == row_number)
        for name, bucket, row_number in boundaries
    )
    ranked_df = with_row_number(
        keyed_df, ["stratum", "bucket"], list(key_cols), largest_group=max_bucket_size
    )
    return {
        (row.stratum, row.bucket, row.seq): [row[name] for name in key_cols]
        for row in ranked_df.filter(reduce(operator.or_, boundary_conditions)).collect()
    }


def _is_at_or_after(key: list[Column], boundary: list) -> Column:
    if len(key) == 1:
        return key[0] >= boundary[0]
    return (key[0] > boundary[0]) | (
        (key[0] == boundary[0]) & _is_at_or_after(key[1:], boundary[1:])
    )


def _take_first_rows(rows: DataFrame, order: _BucketedOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``.

    Unlike ``orderBy().limit()``, this does not send ``n`` rows per partition to a single task.
    """
    bucket_sizes = _bucket_sizes(rows, F.lit("all"), order)["all"]
    candidates_df = rows
    if n < sum(bucket_sizes.values()):
        candidates_df = rows.filter(
            order.bucket <= _locate_position(bucket_sizes, n)[0]
        )
    key_cols = order.key_columns()
    numbered_df = with_row_number(
        checkpoint(candidates_df).withColumns(key_cols), [], list(key_cols)
    )
    return numbered_df.filter(F.col("seq") <= n).select("seq", *rows.columns)
