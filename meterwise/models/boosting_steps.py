"""The two steps of gradient boosting at each tree level: building histograms and finding splits.

Residuals are quantized to multiples of a power of two so that their sums are exact, and rows are
subsampled by hash for each tree. The trees are therefore independent of row and block order.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd

# L2 regularization: added to a leaf's row count to shrink the values of small leaves towards 0.
_LEAF_PENALTY = 1.0
# Bits of precision of the quantized residuals, relative to the label range.
_GRID_DIGITS = 32
_ALL_LEFT = 255
# Up to this many nodes, scanning all rows per node is faster than looking up each row's split.
_FEW_NODES = 16
# Features share a joint histogram as long as it has at least this many rows per slot.
_ROWS_PER_SLOT = 8


class Binning(NamedTuple):
    """Precomputed bin edges, initial prediction (the label mean) and quantization step."""

    edges: list[np.ndarray]
    start: float
    grid: float

    @classmethod
    def of(
        cls, sample: np.ndarray, max_bins: int, label_mean: float, label_range: float
    ) -> "Binning":
        step = 2.0 ** (math.frexp(label_range)[1] - _GRID_DIGITS)
        edges = [_compute_bin_edges(values, max_bins) for values in sample.T]
        return cls(edges, round(label_mean / step) * step, step)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Return the bin indices of ``x``, shaped (feature, row)."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, x.T)], np.uint8
        )

    def on_grid(self, values: np.ndarray) -> np.ndarray:
        return np.round(values / self.grid) * self.grid


class HistogramRequest(NamedTuple):
    """The histograms to compute next. ``salt`` is an odd number that seeds the tree's row sample.

    ``nodes`` holds the root or the smaller node of each sibling pair. The other sibling's histograms
    are derived by subtraction from the parent. ``widths`` is the bin count of each of ``features``.
    """

    features: np.ndarray
    widths: list[int]
    nodes: np.ndarray
    n_bins: int
    salt: np.uint64
    row_share: float

    def trimmed(self, histograms: np.ndarray) -> np.ndarray:
        """Drop each feature's unused bins from the histograms before transfer."""
        return histograms.transpose(0, 3, 1, 2)[self._used_bins()]

    def padded(self, trimmed: np.ndarray) -> np.ndarray:
        """Invert :meth:`trimmed` by filling the unused bins with zeros."""
        histograms = np.zeros((len(self.features), 2, len(self.nodes), self.n_bins))
        histograms.transpose(0, 3, 1, 2)[self._used_bins()] = trimmed
        return histograms

    def _used_bins(self) -> np.ndarray:
        return np.arange(self.n_bins) < np.array(self.widths)[:, None]


class LevelSplits(NamedTuple):
    """Each node's split feature and last bin routed left, plus ``leaves`` on the final level."""

    features: np.ndarray
    last_left: np.ndarray
    leaves: np.ndarray | None


class Rows(NamedTuple):
    """Training state of a block of rows for one fit. ``residuals`` are multiples of ``grid``."""

    bins: np.ndarray
    hashes: np.ndarray
    residuals: np.ndarray
    nodes: np.ndarray
    grid: float = 1.0

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        """Count sampled rows and sum their residuals, shaped (feature, count or sum, node, bin)."""
        features, widths, nodes, n_bins, *_ = request
        row_indices, row_stats = self._amounts(request)
        parents = _take_rows(self.nodes, row_indices) >> 1
        bins = [_take_rows(self.bins[feature], row_indices) for feature in features]
        sums = np.zeros((len(features), len(nodes), n_bins), complex)
        for group in _group_features(
            widths, len(row_stats) // (_ROWS_PER_SLOT * len(nodes))
        ):
            shape = [len(nodes), *(widths[idx] for idx in group)]
            slots = parents.astype(np.min_scalar_type(math.prod(shape)))
            for idx in group:
                slots *= widths[idx]
                slots += bins[idx]
            joint_hist = np.zeros(math.prod(shape), complex)
            np.add.at(joint_hist, slots.astype(np.intp), row_stats)
            *leading_indices, last_idx = group
            for idx in leading_indices:
                joint_hist = joint_hist.reshape(len(nodes), widths[idx], -1)
                sums[idx, :, : widths[idx]] = joint_hist @ np.ones(
                    joint_hist.shape[2], complex
                )
                joint_hist = np.ones(widths[idx], complex) @ joint_hist
            sums[last_idx, :, : widths[last_idx]] = joint_hist.reshape(len(nodes), -1)
        return np.stack([sums.real, sums.imag], axis=1)

    def after(self, level: LevelSplits) -> "Rows":
        """Route rows to child nodes. On the final level, update residuals and reset to the root."""
        n_rows = len(self.nodes)
        if len(level.features) <= _FEW_NODES:
            goes_right = np.zeros(n_rows, bool)
            splits = zip(level.features.tolist(), level.last_left.tolist())
            for node, (feature, split_bin) in enumerate(splits):
                if split_bin != _ALL_LEFT:
                    goes_right |= (self.nodes == node) & (
                        self.bins[feature] > split_bin
                    )
        else:
            node_indices = self.nodes.astype(np.intp)
            row_bins = self.bins.take(
                (level.features * n_rows).take(node_indices) + np.arange(n_rows)
            )
            goes_right = row_bins > level.last_left.take(node_indices)
        nodes = self.nodes + self.nodes + goes_right.view(np.uint8)
        if level.leaves is None:
            return self._replace(nodes=nodes)
        residuals = (-level.leaves).take(nodes, mode="wrap")
        residuals += self.residuals
        return self._replace(residuals=residuals, nodes=np.zeros_like(nodes))

    def _amounts(
        self, request: HistogramRequest
    ) -> tuple[np.ndarray | None, np.ndarray]:
        """Return the indices (``None`` for all) and statistics of the rows in the requested nodes.

        Packing the count and residual into one complex number accumulates both in a single step.
        Unsampled rows contribute 0, which is faster than filtering them out.
        """
        if len(request.nodes) <= _FEW_NODES:
            mask = reduce(
                operator.ior, (self.nodes == node for node in request.nodes.tolist())
            )
        else:
            mask = request.nodes.take(self.nodes >> 1) == self.nodes
        row_indices = None if mask.all() else np.flatnonzero(mask)
        residuals = _take_rows(self.residuals, row_indices)
        is_sampled = 1.0
        if request.row_share < 1:
            is_sampled = _take_rows(self.hashes, row_indices) * request.salt < int(
                request.row_share * 2**64
            )
            is_sampled = is_sampled.view(np.uint8).astype(float)
        row_stats = np.empty(len(residuals), complex)
        row_stats.real = is_sampled
        np.multiply(residuals, is_sampled, out=row_stats.imag)
        return row_indices, row_stats


class BoostingState:
    """Training state of one ensemble. Operates only on histograms, never on individual rows."""

    def __init__(self, settings: dict, binning: Binning):
        self.settings, self.binning = settings, binning
        self.levels: list[LevelSplits] = []
        self._parents: np.ndarray | None = None
        self._random = np.random.default_rng(settings["seed"])
        self.request: HistogramRequest | None = self._root_request()

    def lengthen(self, n_trees: int) -> None:
        """Extend training to at least ``n_trees``, as if configured that way from the start."""
        n_trees = max(n_trees, self.settings["numTrees"])
        self.settings = self.settings | {"numTrees": n_trees}
        if not self.request and len(self.levels) < n_trees * self.settings["maxDepth"]:
            self.request = self._root_request()

    def add(self, level: LevelSplits) -> None:
        """Append a level chosen by this state or a copy of it. A copy must finish its last tree."""
        self.levels.append(level)
        if level.leaves is not None:
            self._parents = self.request = None
            self.lengthen(self.settings["numTrees"])

    def split(self, histograms: np.ndarray) -> LevelSplits:
        """Find the best splits in the requested histograms and set the next ``request``, if any."""
        histograms = self._with_siblings(histograms)
        counts, sums = histograms.transpose(1, 2, 0, 3).cumsum(axis=3)
        total_counts = counts[:, 0, -1:]
        total_sums = sums[:, 0, -1:]
        counts, sums = (
            left_stats.reshape(len(total_sums), -1) for left_stats in (counts, sums)
        )
        left = sums / (counts + _LEAF_PENALTY)
        right = (total_sums - sums) / (total_counts - counts + _LEAF_PENALTY)
        gains = left * sums + right * (total_sums - sums)
        # The last candidate sends all rows left and is used unless a real split has a higher gain.
        best = np.where(gains.max(axis=1) > gains[:, -1], gains.argmax(axis=1), -1)
        feature_indices, split_bins = np.divmod(best, self.request.n_bins)
        split_bins = np.where(best < 0, _ALL_LEFT, split_bins).astype(np.uint8)
        level = LevelSplits(self.request.features[feature_indices], split_bins, None)

        if (len(self.levels) + 1) % self.settings["maxDepth"]:
            self._parents, parents = histograms, np.arange(len(best))
            right_is_smaller = 2 * counts[parents, best] > total_counts[:, 0]
            self.request = self.request._replace(nodes=2 * parents + right_is_smaller)
        else:
            means = np.column_stack(
                [side[range(len(best)), best] for side in (left, right)]
            )
            leaves = self.binning.on_grid(self.settings["learningRate"] * means.ravel())
            level = level._replace(leaves=leaves)
        self.add(level)
        return level

    def nodes(self) -> pd.DataFrame:
        """Return the trained ensemble as a node table of full trees in binary heap layout."""
        n_trees = self.settings["numTrees"]
        n_internal = 2 ** self.settings["maxDepth"] - 1
        features, split_bins, leaves = (
            np.concatenate([part for part in parts if part is not None]).reshape(
                n_trees, -1
            )
            for parts in zip(*self.levels)
        )
        leaves[0] += self.binning.start
        edges = np.full((len(self.binning.edges), _ALL_LEFT + 1), math.inf)
        for row, feature_edges in zip(edges, self.binning.edges):
            row[: len(feature_edges)] = feature_edges
        tree, node = (
            index.ravel() for index in np.indices((n_trees, 2 * n_internal + 1))
        )
        position = np.arange(len(node))
        leaf_padding = [(0, 0), (0, n_internal + 1)]
        return pd.DataFrame(
            {
                "tree": tree,
                "level": np.log2(node + 1).astype(int),
                "feature": np.pad(features, leaf_padding).ravel(),
                "threshold": np.pad(edges[features, split_bins], leaf_padding).ravel(),
                "left": np.where(node < n_internal, position + node + 1, position),
                "right": np.where(node < n_internal, position + node + 2, position),
                "value": np.pad(leaves, [(0, 0), (n_internal, 0)]).ravel(),
            }
        )

    def _with_siblings(self, requested_histograms: np.ndarray) -> np.ndarray:
        if self._parents is None:
            return requested_histograms
        histograms = np.repeat(self._parents - requested_histograms, 2, axis=2)
        histograms[:, :, self.request.nodes] = requested_histograms
        return histograms

    def _root_request(self) -> HistogramRequest:
        n_features = len(self.binning.edges)
        n_sampled = features_per_tree(self.settings, n_features)
        features = np.sort(self._random.permutation(n_features)[:n_sampled])
        salt = self._random.integers(2**64, dtype=np.uint64) | 1
        n_bins = 1 + max(map(len, self.binning.edges))
        widths = [1 + len(self.binning.edges[feature]) for feature in features]
        return HistogramRequest(
            features, widths, np.zeros(1, int), n_bins, salt, self.settings["rowShare"]
        )


def features_per_tree(settings: dict, n_features: int) -> int:
    """Return the number of features sampled per tree, the only effect of ``featureShare``."""
    return max(1, round(settings["featureShare"] * n_features))


def _take_rows(values: np.ndarray, row_indices: np.ndarray | None) -> np.ndarray:
    return values if row_indices is None else values.take(row_indices, mode="wrap")


def _group_features(widths: list[int], max_slots: int) -> list[list[int]]:
    """Group the indices of features that can share a joint histogram over their bins.

    Each row is then accumulated once per group, and per-feature histograms are the marginals.
    """
    groups = []
    for idx in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for group in groups:
            if math.prod(widths[member] for member in group) * widths[idx] <= max_slots:
                group.insert(0, idx)
                break
        else:
            groups.append([idx])
    return groups


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges at the midpoints between adjacent distinct values.

    With more than ``max_bins`` distinct values, edges are spaced by both row count and gap width.
    Including the width ensures that long, sparse tails also get edges.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    mass = np.minimum(counts[:-1], len(values) / max_bins)
    width = np.sqrt(np.diff(distinct))
    cum_weights = np.cumsum(2 * mass / mass.sum() + width / width.sum())
    return np.unique(
        midpoints[np.searchsorted(cum_weights, np.arange(1, max_bins) * 3 / max_bins)]
    )
