"""Level-wise random forest training that grows all trees by one level per pass over the data.

Spark ML stores a bootstrap count and a node ID for every row and tree, which for a hundred trees is
many times the size of the input. This implementation stores no per-tree row state: each pass
regenerates the bootstrap counts from the seed and routes the rows through the existing levels.
Spark then merges each tree's histograms in one task, and only the best splits are collected.

Rows with the same bins and label are indistinguishable to a tree, so they are aggregated into one
"cell" with a row count. Each row's bootstrap count is Poisson distributed, so each cell's is too,
with its row count as the mean.

Splits minimise the squared error. For a 0/1 label that is half the Gini impurity, so the same trees
work for classification. Histograms are complex-valued: the real part holds the row count and the
imaginary part holds the label sum.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.arrays import lists_to_matrix, rechunk_batches
from meterwise.models.boosting_steps import Binning
from meterwise.models.routing import TreeRouter
from meterwise.session import reduce_worker_gc_overhead
from meterwise.sources.storage import checkpoint, checkpoint_to_parquet

BLOCK_CELLS = 2**16
# Every task shuffles its histograms, so only exceed this task count once the tasks are at capacity.
_FIRST_TASKS = 24
_FULL_TASK_CELLS = 2**22
# Histogram slot budget per pass, across all trees. A level that exceeds it takes multiple passes.
PASS_SLOTS = 2**23
# As in Spark ML, candidate thresholds come from a sample, but splits are evaluated on all rows.
_THRESHOLD_SAMPLE_SIZE = 2**15
# Cells up to this row count are sampled from a Poisson quantile lookup table, which is much faster.
_MAX_LOOKUP_COUNT = 16
_N_QUANTILES = 2**14
_ALL_LEFT = 255

_SPLITS_SCHEMA = (
    "tree long, place long, choice long, last_left long, "
    "n_left double, sum_left double, n_right double, sum_right double"
)


class ForestConfig(NamedTuple):
    """Forest hyperparameters. A single tree is not bootstrapped."""

    n_trees: int
    max_depth: int
    features_per_split: int
    seed: int
    max_bins: int = 32
    min_leaf_rows: int = 1

    def validate(self) -> None:
        if min(self.n_trees, self.min_leaf_rows) < 1 or not 1 < self.max_bins <= 256:
            raise ValueError(
                "numTrees and minLeafRows must be positive, and maxBins from 2 to 256"
            )


class BinnedDataset(NamedTuple):
    """Training data as checkpointed blocks of cells, with bin edges and label statistics."""

    blocks: DataFrame
    edges: list[np.ndarray]
    mean: float
    least: float
    greatest: float


class _TreeBuilder:
    """Builds a tree level by level, storing each right child directly after its left sibling.

    ``open`` lists the nodes that may still be split, and ``choices`` their candidate features.
    """

    def __init__(
        self, tree_id: int, growth: ForestConfig, width: int, label_mean: float
    ):
        self.number = tree_id
        self.growth = growth
        self._width = width
        self.level, self.feature, self.left = np.zeros((3, 1), np.intp)
        self.last_left = np.full(1, _ALL_LEFT, np.uint8)
        self.n_rows = np.zeros(1)
        self.value = np.full(1, label_mean)
        self._open(np.zeros(1, np.intp))

    def places(self) -> np.ndarray:
        """Return each node's index in ``open``, or -1 if it is not open."""
        open_indices = np.full(len(self.left), -1)
        open_indices[self.open] = np.arange(len(self.open))
        return open_indices

    def children(self, offset: int) -> np.ndarray:
        """Return each node's left and right child indices, with the root at index ``offset``."""
        is_split = self.left != np.arange(len(self.left))
        return offset + np.column_stack([self.left, self.left + is_split])

    def add_to(
        self,
        histograms: np.ndarray,
        bins: np.ndarray,
        stats: np.ndarray,
        weights: np.ndarray,
        open_indices: np.ndarray,
    ) -> None:
        """Add a block's sampled cells to ``histograms``, shaped (candidate, open node, bin)."""
        n_cells = bins.shape[1]
        active_cells = np.flatnonzero((weights > 0) & (open_indices >= 0))
        open_indices = open_indices.take(active_cells)
        stats = stats.take(active_cells) * weights.take(active_cells)
        offsets = open_indices * histograms.shape[2]
        for histogram, features in zip(histograms, self.choices.T):
            if (features == features[0]).all():
                feature_bins = bins[features[0]].take(active_cells)
            else:
                feature_bins = bins.take(
                    (features * n_cells).take(open_indices) + active_cells
                )
            np.add.at(histogram.reshape(-1), offsets + feature_bins, stats)

    def split(
        self, best_splits: pd.DataFrame, label_min: float, label_max: float
    ) -> None:
        """Add a level. A child whose mean equals ``label_min`` or ``label_max`` is a leaf."""
        sizes, sums = (
            best_splits[[f"{stat}_left", f"{stat}_right"]].to_numpy()
            for stat in ("n", "sum")
        )
        if len(self.left) == 1 and sizes.sum():
            self.n_rows[0], self.value[0] = sizes.sum(), sums.sum() / sizes.sum()
        level = self.level[-1] + 1
        should_split = (sizes[:, 1] > 0) & (level <= self.growth.max_depth)
        parents = self.open[should_split]
        sizes = sizes[should_split].ravel()
        children = len(self.left) + np.arange(len(sizes))
        means = sums[should_split].ravel() / sizes
        self.feature[parents] = self.choices[
            should_split, best_splits["choice"].to_numpy()[should_split]
        ]
        self.last_left[parents] = best_splits["last_left"].to_numpy()[should_split]
        self.left[parents] = children[::2]

        self.level = np.append(self.level, np.full_like(children, level))
        self.feature = np.append(self.feature, np.zeros_like(children))
        self.last_left = np.append(
            self.last_left, np.full_like(children, _ALL_LEFT, np.uint8)
        )
        self.left = np.append(self.left, children)
        self.n_rows, self.value = np.append(self.n_rows, sizes), np.append(
            self.value, means
        )
        is_splittable = (sizes >= 2 * self.growth.min_leaf_rows) & (
            level < self.growth.max_depth
        )
        self._open(children[is_splittable & (label_min < means) & (means < label_max)])

    def nodes(self, thresholds: np.ndarray, offset: int) -> pd.DataFrame:
        """Return the tree as node table rows, starting at index ``offset``."""
        left, right = self.children(offset).T
        return pd.DataFrame(
            {
                "tree": self.number,
                "level": self.level,
                "feature": self.feature,
                "threshold": thresholds[self.feature, self.last_left],
                "left": left,
                "right": right,
                "value": self.value,
                "n_rows": self.n_rows,
            }
        )

    def _open(self, nodes: np.ndarray) -> None:
        rng = np.random.default_rng(
            [self.growth.seed % 2**64, 0, self.number, len(self.left)]
        )
        shuffled = rng.random((len(nodes), self._width)).argsort()
        self.open, self.choices = nodes, np.sort(
            shuffled[:, : self.growth.features_per_split]
        )


def grow_forest(
    df: DataFrame, features: Sequence[str], label: str, growth: ForestConfig
) -> pd.DataFrame:
    """Train a forest and return its node table, with mean label ``value`` and sampled ``n_rows``.

    The result depends on the contents of ``df`` and the seed, not on partitioning or row order.
    """
    (nodes,) = grow_on(
        build_binned_dataset(df, features, label, growth),
        growth,
        [growth.min_leaf_rows],
    )
    return nodes


def build_binned_dataset(
    df: DataFrame, features: Sequence[str], label: str, growth: ForestConfig
) -> BinnedDataset:
    """Bin the training data. The result is reusable for any config with the same ``max_bins``."""
    growth.validate()
    df = df.select(
        F.array(*(F.col(name).cast("double") for name in features)).alias("x"),
        F.col(label).cast("double").alias("y"),
        F.xxhash64(*sorted(set(df.columns) - {"fold"})).alias("hash"),
    )
    n_distinct, label_mean, label_min, label_max = df.agg(
        F.approx_count_distinct("hash"), F.avg("y"), F.min("y"), F.max("y")
    ).first()
    if label_mean is None:
        raise ValueError("a forest needs at least one training row")
    sample_df = df.where(
        F.pmod("hash", F.lit(n_distinct)) < _THRESHOLD_SAMPLE_SIZE
    ).distinct()
    sample = lists_to_matrix(sample_df.select("x").toArrow()["x"], len(features))
    binning = Binning.of(
        _validate_values(sample), growth.max_bins, label_mean, label_max - label_min
    )
    return BinnedDataset(
        _pack_blocks(df, binning), binning.edges, label_mean, label_min, label_max
    )


def grow_on(
    cells: BinnedDataset, growth: ForestConfig, leaf_sizes: Sequence[int]
) -> list[pd.DataFrame]:
    """Train one forest per minimum leaf size on a binned dataset, sharing passes over the data."""
    blocks_df, edges, label_mean, label_min, label_max = cells
    n_bins, forests = 1 + max(map(len, edges)), []
    for leaf_size in leaf_sizes:
        config = growth._replace(min_leaf_rows=leaf_size)
        config.validate()
        forests.append(
            [
                _TreeBuilder(tree_id, config, len(edges), label_mean)
                for tree_id in range(config.n_trees)
            ]
        )
    while active_trees := [
        tree for trees in forests for tree in trees if len(tree.open)
    ]:
        trees_per_pass = max(
            1, PASS_SLOTS // (n_bins * max(tree.choices.size for tree in active_trees))
        )
        for trees in batched(active_trees, trees_per_pass):
            splits = _find_best_splits(blocks_df, trees, n_bins, growth)
            for tree_idx, best_splits in splits.sort_values(["tree", "place"]).groupby(
                "tree"
            ):
                trees[tree_idx].split(best_splits, label_min, label_max)
    return [_build_node_table(trees, edges) for trees in forests]


def _build_node_table(
    trees: Sequence[_TreeBuilder], edges: Sequence[np.ndarray]
) -> pd.DataFrame:
    thresholds = np.array(
        [np.pad(bin_edges, (0, _ALL_LEFT + 1 - len(bin_edges))) for bin_edges in edges]
    )
    offsets = np.cumsum([0, *(len(tree.left) for tree in trees)])
    node_tables = [
        tree.nodes(thresholds, offset) for tree, offset in zip(trees, offsets)
    ]
    return pd.concat(node_tables, ignore_index=True)


def _validate_values(values: np.ndarray) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError(
            "a forest cannot learn from rows with a missing feature or label"
        )
    return values


def _pack_blocks(df: DataFrame, binning: Binning) -> DataFrame:
    """Aggregate rows into cells, packed as one row per block. The layout depends only on content."""
    n_features = len(binning.edges)

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.py_buffer(
                binning.bins(
                    _validate_values(lists_to_matrix(batch["x"], n_features))
                ).T.tobytes()
            )
            row_bins = pa.Array.from_buffers(
                pa.binary(n_features), len(batch), [None, bins]
            )
            yield pa.record_batch({"bins": row_bins.cast(pa.binary()), "y": batch["y"]})

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(rechunk_batches(batches, BLOCK_CELLS)):
            bins = np.frombuffer(b"".join(block["bins"].to_numpy()), np.uint8)
            yield pa.record_batch(
                {
                    "task": [block["task"][0].as_py()],
                    "block": [block_id],
                    "bins": [bins.reshape(-1, n_features).T.tobytes()],
                    "labels": [_validate_values(block["y"].to_numpy()).tobytes()],
                    "counts": [block["count"].to_numpy().tobytes()],
                }
            )

    binned_df = df.select("x", "y").mapInArrow(bin_features, "bins binary, y double")
    cells_df = checkpoint_to_parquet(binned_df.groupBy("bins", "y").count())
    n_cells = cells_df.count()
    n_partitions = max(
        min(math.ceil(n_cells / BLOCK_CELLS), _FIRST_TASKS),
        math.ceil(n_cells / _FULL_TASK_CELLS),
    )
    return checkpoint(
        cells_df.repartition(n_partitions, "bins", "y")
        .sortWithinPartitions("bins", "y")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(
            pack_cells,
            "task long, block long, bins binary, labels binary, counts binary",
        )
    )


def _find_best_splits(
    blocks_df: DataFrame,
    trees: Sequence[_TreeBuilder],
    n_bins: int,
    growth: ForestConfig,
) -> pd.DataFrame:
    """Return the best split for each open node of each tree, in one pass over the cells.

    The ``tree`` column is an index into ``trees``.
    """
    shapes = {
        tree_idx: (*tree.choices.T.shape, n_bins) for tree_idx, tree in enumerate(trees)
    }
    leaf_sizes = [tree.growth.min_leaf_rows for tree in trees]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduce_worker_gc_overhead()
        histograms = {
            tree_idx: np.zeros(shape, complex) for tree_idx, shape in shapes.items()
        }
        quantiles, task_id = _poisson_quantiles(), -1
        router = _build_router(trees)
        open_indices = np.concatenate([tree.places() for tree in trees])
        for row in rechunk_batches(batches, 1):
            task_id, block_id, bins, labels, counts = (
                column[0].as_py() for column in row.columns
            )
            counts = np.frombuffer(counts, np.int64)
            stats = 1 + 1j * np.frombuffer(labels)
            bins = np.frombuffer(bins, np.uint8).reshape(-1, len(counts))
            seeds = [
                [growth.seed % 2**64, 1, tree.number, task_id, block_id]
                for tree in trees
            ]
            use_bootstrap = growth.n_trees > 1
            samples = (
                _draw_bootstrap_counts(counts, seeds, quantiles)
                if use_bootstrap
                else [counts] * len(trees)
            )
            for tree_idx, (weights, leaves) in enumerate(
                zip(samples, router.leaves(bins))
            ):
                trees[tree_idx].add_to(
                    histograms[tree_idx],
                    bins,
                    stats,
                    weights,
                    open_indices.take(leaves),
                )
        for tree_idx, histogram in histograms.items():
            slots = np.flatnonzero(histogram.real > 0).astype(np.int32)
            sparse_histogram = {
                "slots": [slots.tobytes()],
                "sums": [histogram.take(slots).tobytes()],
            }
            yield pa.record_batch(
                {"tree": [tree_idx], "task": [task_id], **sparse_histogram}
            )

    def select_splits(key: tuple, partials: pa.Table) -> pa.Table:
        tree_idx = key[0].as_py()
        partials = partials.sort_by("task")
        histogram = np.zeros(math.prod(shapes[tree_idx]), complex)
        for slots, sums in zip(partials["slots"], partials["sums"]):
            histogram[np.frombuffer(slots.as_py(), np.int32)] += np.frombuffer(
                sums.as_py(), complex
            )
        best_splits = _best_splits_from_histograms(
            histogram.reshape(shapes[tree_idx]), leaf_sizes[tree_idx]
        )
        return pa.table(
            {"tree": np.full_like(best_splits["place"], tree_idx), **best_splits}
        )

    n_partitions = min(len(trees), blocks_df.rdd.getNumPartitions())
    partials_df = blocks_df.mapInArrow(
        build_histograms, "tree long, task long, slots binary, sums binary"
    )
    by_tree = partials_df.repartition(n_partitions, "tree").groupBy("tree")
    return by_tree.applyInArrow(select_splits, _SPLITS_SCHEMA).toArrow().to_pandas()


def _build_router(trees: Sequence[_TreeBuilder]) -> TreeRouter:
    """Build a router for binned rows over the current levels, numbering nodes across all trees."""
    offsets = np.cumsum([0, *(len(tree.left) for tree in trees)])
    tree_arrays = [
        (tree.level, tree.feature, tree.last_left, tree.children(offset))
        for tree, offset in zip(trees, offsets)
    ]
    return TreeRouter(*map(np.concatenate, zip(*tree_arrays)))


def _best_splits_from_histograms(
    histograms: np.ndarray, min_leaf_rows: int
) -> dict[str, np.ndarray]:
    """Return each node's best split. If no split has positive gain, all rows go left."""
    _, n_nodes, n_bins = histograms.shape
    left = histograms.transpose(1, 0, 2).cumsum(axis=2)
    left, right = (side.reshape(n_nodes, -1) for side in (left, left[:, :, -1:] - left))
    left_mean, right_mean = (
        side.imag / np.maximum(side.real, 1) for side in (left, right)
    )
    mean_diff = np.abs(left_mean - right_mean)
    is_valid = (np.minimum(left.real, right.real) >= min_leaf_rows) & (
        mean_diff > 1e-12 * abs(left_mean)
    )
    gains = is_valid * left.real * right.real * mean_diff**2
    open_indices = np.arange(n_nodes)
    best_indices = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), n_bins - 1)
    return {
        "place": open_indices,
        "choice": best_indices // n_bins,
        "last_left": best_indices % n_bins,
        "n_left": left.real[open_indices, best_indices],
        "sum_left": left.imag[open_indices, best_indices],
        "n_right": right.real[open_indices, best_indices],
        "sum_right": right.imag[open_indices, best_indices],
    }


def _poisson_quantiles() -> np.ndarray:
    """Return evenly spaced Poisson quantiles, one row per mean from 1 to ``_MAX_LOOKUP_COUNT``."""
    means = np.arange(1, _MAX_LOOKUP_COUNT + 1)[:, None]
    outcomes = np.arange(4 * _MAX_LOOKUP_COUNT)
    pmf = np.exp(
        outcomes * np.log(means) - means - np.log(np.maximum(outcomes, 1)).cumsum()
    )
    scaled_cdf = np.round(pmf.cumsum(axis=1) * _N_QUANTILES).astype(int)
    return np.array(
        [np.repeat(outcomes, repeats) for repeats in np.diff(scaled_cdf, prepend=0)],
        np.uint8,
    )


def _draw_bootstrap_counts(
    counts: np.ndarray, seeds: Sequence[Sequence[int]], quantiles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the Poisson bootstrap count of every cell, one array per seed."""
    offsets = (np.minimum(counts, _MAX_LOOKUP_COUNT) - 1) * _N_QUANTILES
    large_cells = np.flatnonzero(counts > _MAX_LOOKUP_COUNT)
    for seed in seeds:
        rng = np.random.default_rng(seed)
        quantile_indices = rng.integers(_N_QUANTILES, size=len(counts), dtype=np.uint16)
        bootstrap_counts = quantiles.take(offsets + quantile_indices).astype(float)
        bootstrap_counts[large_cells] = rng.poisson(counts[large_cells])
        yield bootstrap_counts
