"""Histogram-based regression trees and random forests, stored as node tables.

Node tables have two advantages. Trees can be pruned by the minimum rows required to split a node,
which Spark ML has no parameter for. And because pruning a greedy tree gives exactly the tree that
stricter limits would have produced, search candidates can share one forest per fold.

A node table is a pandas DataFrame whose size is bounded by depth and tree count, not by data size.
``left`` and ``right`` are row indices, and a leaf points to itself. Values less than or equal to
``threshold`` go left. A prediction is the sum of the reached leaf's ``value`` over all trees.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.arrays import rechunk_batches
from meterwise.models.base import CrossValidationData, TableModel, TreeEstimator, param
from meterwise.models.forest_growth import (
    BinnedDataset,
    ForestConfig,
    build_binned_dataset,
    grow_forest,
    grow_on,
)
from meterwise.models.routing import TreeRouter
from meterwise.operators.splits import get_fold_train_test
from meterwise.session import SEED, map_concurrently

_NODE_COLUMNS = ["tree", "level", "feature", "threshold", "left", "right", "value"]
# Build each predictor once per this many validation rows, regardless of the Arrow batch size.
_SCORING_BATCH_ROWS = 2**17
# Route rows through the trees in chunks of this size so they stay in the CPU cache.
_ROUTED_ROWS = 2**15


def make_predictor(nodes: pd.DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a reusable :func:`predict` function that preprocesses the node table only once."""
    splits = (nodes[name].to_numpy() for name in ("level", "feature", "threshold"))
    router = TreeRouter(*splits, nodes[["left", "right"]].to_numpy(dtype=np.intp))
    node_values = nodes["value"].to_numpy()

    def sum_leaf_values(x: np.ndarray) -> np.ndarray:
        predictions = np.zeros(len(x))
        for start in range(0, len(x), _ROUTED_ROWS):
            row_slice = slice(start, start + _ROUTED_ROWS)
            for leaves in router.leaves(np.ascontiguousarray(x[row_slice].T)):
                predictions[row_slice] += node_values.take(leaves)
        return predictions

    return sum_leaf_values


def predict(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """Return the node table's prediction for each row of ``x``."""
    return make_predictor(nodes)(x)


def compute_validation_mse(
    data: CrossValidationData,
    n_trials: int,
    get_nodes: Callable[[int, int], pd.DataFrame],
) -> list[list[float]]:
    """Compute the validation MSE for every trial and fold in one pass over the data."""
    features, label = data.features, data.label

    def compute_sse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _SCORING_BATCH_ROWS):
            for fold, fold_pdf in chunk.to_pandas().groupby("fold"):
                x, y = (
                    fold_pdf[features].to_numpy(dtype=float),
                    fold_pdf[label].to_numpy(),
                )
                sse = [
                    np.sum((predict(get_nodes(trial, fold), x) - y) ** 2)
                    for trial in range(n_trials)
                ]
                metrics = {
                    "trial": range(n_trials),
                    "fold": int(fold),
                    "n": len(y),
                    "sse": sse,
                }
                yield pa.RecordBatch.from_pandas(pd.DataFrame(metrics))

    errors = (
        data.rows.select("fold", label, *features)
        .mapInArrow(compute_sse, "trial long, fold long, n long, sse double")
        .groupBy("trial", "fold")
        .agg(F.sum("sse") / F.sum("n"))
        .collect()
    )
    return np.reshape([mse for *_, mse in sorted(errors)], (n_trials, -1)).tolist()


class TreeEnsembleModel(TableModel):
    """Tree ensemble model backed by a node table."""

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        nodes: pd.DataFrame,
        features: list[str],
        **params: object,
    ) -> TableModel:
        table = pa.Table.from_pandas(nodes[_NODE_COLUMNS].reset_index(names="node"))
        return cls(spark.createDataFrame(table), inputCols=features, **params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self._leaf_sum())

    def _leaf_sum(self) -> Column:
        predictor = make_predictor(self.table.toArrow().sort_by("node").to_pandas())

        @F.pandas_udf("double")
        def predict_udf(features: pd.DataFrame) -> pd.Series:
            return pd.Series(predictor(features.to_numpy(dtype=float)))

        # Mark as nondeterministic so Spark does not inline and re-evaluate the UDF in later filters.
        return predict_udf.asNondeterministic()(F.struct(*self.getInputCols()))


class ForestModel(TreeEnsembleModel):
    """Averages the trees' predictions. Dividing after summing keeps probabilities at or below 1."""

    numTrees = param("numTrees", "the number of trees")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean = self._leaf_sum() / self.getOrDefault("numTrees")
        return dataset.withColumn(self.getPredictionCol(), mean)


class ForestRegressor(TreeEstimator):
    """Random forest of bootstrapped squared-error trees that considers all features at each split."""

    minSplitRows = param("minSplitRows", "the least rows that a node needs to be split")
    minLeafRows = param("minLeafRows", "the least rows in a leaf")
    maxBins = param(
        "maxBins", "the most thresholds tried per feature, plus one; up to 256"
    )
    defaults = {
        "numTrees": 50,
        "maxDepth": 10,
        "minSplitRows": 2,
        "minLeafRows": 1,
        "maxBins": 32,
        "seed": SEED,
    }

    def grow(self, df: DataFrame) -> PipelineModel:
        """Fit the equivalent Spark ML model, ignoring ``minSplitRows``.

        A single tree is not bootstrapped. Spark ML stores state for every row and tree, so prefer
        ``fit`` for large forests.
        """
        settings = self.settings()
        forest = RandomForestRegressor(
            featureSubsetStrategy="all",
            bootstrap=settings["numTrees"] > 1,
            cacheNodeIds=settings["numTrees"] > 1,
            minInstancesPerNode=settings["minLeafRows"],
            **{
                name: settings[name]
                for name in ("numTrees", "maxDepth", "maxBins", "seed")
            },
        )
        return self._fit_with(forest, df)

    def growth(self) -> ForestConfig:
        """Return the config used to train the forest before pruning with :meth:`cut_back`."""
        features = self.getInputCols()
        settings = self.settings()
        return ForestConfig(
            n_trees=settings["numTrees"],
            max_depth=settings["maxDepth"],
            features_per_split=len(features),
            seed=settings["seed"],
            max_bins=settings["maxBins"],
            min_leaf_rows=settings["minLeafRows"],
        )

    def grow_nodes(self, df: DataFrame) -> pd.DataFrame:
        """Train the forest and return the unpruned nodes, each with its mean label and ``n_rows``."""
        return grow_forest(df, self.getInputCols(), self.getLabelCol(), self.growth())

    def cut_back(self, unpruned_nodes: pd.DataFrame) -> pd.DataFrame:
        """Prune a forest to these settings. It must have at least this tree count and depth."""
        settings = self.settings()
        nodes = unpruned_nodes[unpruned_nodes["tree"] < settings["numTrees"]]
        becomes_leaf = (nodes["level"] >= settings["maxDepth"]) | (
            nodes["n_rows"] < settings["minSplitRows"]
        )
        return nodes.assign(
            left=np.where(becomes_leaf, nodes.index, nodes["left"]),
            right=np.where(becomes_leaf, nodes.index, nodes["right"]),
        )

    def _fit(self, dataset: DataFrame) -> ForestModel:
        nodes = self.cut_back(self.grow_nodes(dataset))
        n_trees = self.getOrDefault("numTrees")
        return ForestModel.of(
            dataset.sparkSession, nodes, self.getInputCols(), numTrees=n_trees
        )


class TreeRegressor(ForestRegressor):
    """Single squared-error tree trained on all rows, with more bins than is practical for a forest."""

    defaults = ForestRegressor.defaults | {"numTrees": 1, "maxDepth": 5, "maxBins": 256}


class ForestCrossValidator:
    """Cross-validates trees or forests by pruning the largest models in the parameter grid."""

    def __init__(self, data: CrossValidationData, param_grid: Mapping[str, Sequence]):
        self._data = data
        self._largest = {
            name: max(param_grid[name])
            for name in ("numTrees", "maxDepth")
            if name in param_grid
        }
        self._grown = {}
        self._cells: dict[tuple, list[BinnedDataset]] = {}

    def fold_errors(self, candidates: Sequence[ForestRegressor]) -> list[list[float]]:
        self._grow_missing(candidates)
        broadcast_forests = self._grown

        def get_nodes(trial: int, fold: int) -> pd.DataFrame:
            candidate = candidates[trial]
            nodes = candidate.cut_back(
                broadcast_forests[candidate.getOrDefault("minLeafRows"), fold].value
            )
            return nodes.assign(
                value=nodes["value"] / candidate.getOrDefault("numTrees")
            )

        return compute_validation_mse(self._data, len(candidates), get_nodes)

    def _grow_missing(self, candidates: Sequence[ForestRegressor]) -> None:
        """Train uncached forests. Only ``minLeafRows`` changes the splits and so requires a refit."""
        spark = self._data.rows.sparkSession
        by_leaf_size = {
            candidate.getOrDefault("minLeafRows"): candidate for candidate in candidates
        }
        missing: dict[ForestConfig, list[int]] = {}
        for leaf_size, estimator in by_leaf_size.items():
            if (leaf_size, 0) not in self._grown:
                largest = estimator.copy(
                    {estimator.getParam(k): v for k, v in self._largest.items()}
                )
                missing.setdefault(
                    largest.growth()._replace(min_leaf_rows=1), []
                ).append(leaf_size)
        for config, leaf_sizes in missing.items():
            train_forests = partial(grow_on, growth=config, leaf_sizes=leaf_sizes)
            forests_by_fold = map_concurrently(
                spark, train_forests, self._cells_by_fold(by_leaf_size[leaf_sizes[0]])
            )
            for fold, forests in enumerate(forests_by_fold):
                for leaf_size, nodes in zip(leaf_sizes, forests):
                    self._grown[leaf_size, fold] = spark.sparkContext.broadcast(nodes)

    def _cells_by_fold(self, candidate: ForestRegressor) -> list[BinnedDataset]:
        """Return each fold's binned training data, cached by features, label and ``maxBins``."""
        features = candidate.getInputCols()
        label = candidate.getLabelCol()
        df = self._data.rows

        def bin_fold(fold: int) -> BinnedDataset:
            return build_binned_dataset(
                get_fold_train_test(df, fold)[0], features, label, candidate.growth()
            )

        if (
            cache_key := (*features, label, candidate.getOrDefault("maxBins"))
        ) not in self._cells:
            self._cells[cache_key] = map_concurrently(
                df.sparkSession, bin_fold, range(self._data.n_folds)
            )
        return self._cells[cache_key]
