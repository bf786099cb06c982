"""Spark ML base classes for models that read their features from named numeric columns.

Each model selects its own ``inputCols`` from the input DataFrame, so feature selection needs no
separate pipeline stage and cannot get out of sync with the model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.splits import N_FOLDS

_TREE_ROWS_PER_TASK = 200_000
# Exceed this task count only when there would be more than _FULL_TASK_ROWS rows per task.
_FIRST_TASKS = 8
_FULL_TASK_ROWS = 500_000


def param(name: str, doc: str) -> Param:
    """Declare a parameter in the body of an estimator or model class."""
    return Param(Params._dummy(), name, doc)


def make_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Create the stage that assembles columns into the ``features`` vector for Spark ML models."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def repartition_deterministically(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, n_trees: int
) -> DataFrame:
    """Repartition and sort rows for tree training so that the layout depends only on the data.

    Spark draws bootstrap samples by position in a partition, so this makes seeded fits reproducible
    across clusters, input file layouts and recomputation of lost partitions. The features most
    correlated with the label come first in the sort key, so adjacent rows follow the same tree
    paths, which improves CPU cache locality.

    Every task shuffles a histogram per active node, so for small tables the partition count is
    limited according to the work needed to train ``n_trees``.
    """
    scaled_covs = (
        F.try_divide(F.covar_pop(name, label_col), F.stddev_pop(name))
        for name in feature_cols
    )
    n_rows, *scores = df.agg(
        F.count("*"), *(F.round(F.abs(cov), 6) for cov in scaled_covs)
    ).first()
    score_by_feature = {name: value or 0.0 for name, value in zip(feature_cols, scores)}
    ranked_features = sorted(feature_cols, key=score_by_feature.get, reverse=True)
    sort_cols = list(dict.fromkeys([*ranked_features, *df.columns]))

    min_partitions = min(1 + n_rows * n_trees // _TREE_ROWS_PER_TASK, _FIRST_TASKS)
    n_partitions = max(min_partitions, math.ceil(n_rows / _FULL_TASK_ROWS))
    return df.repartition(n_partitions, *df.columns).sortWithinPartitions(*sort_cols)


@dataclass(frozen=True)
class CrossValidationData:
    """A DataFrame with a ``fold`` column, plus the names of its feature and label columns."""

    rows: DataFrame
    features: list[str]
    label: str = "label"
    n_folds: int = N_FOLDS


class ColumnEstimator(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator configured by keyword arguments, falling back to ``defaults``."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def settings(self) -> dict[str, Any]:
        """Return the current value of each parameter listed in ``defaults``."""
        return {name: self.getOrDefault(name) for name in self.defaults}


class TreeEstimator(ColumnEstimator):
    """Base estimator for decision trees and tree ensembles."""

    numTrees = param("numTrees", "the number of trees")
    maxDepth = param("maxDepth", "the greatest depth of a tree")
    seed = param("seed", "the random seed")

    def _fit_with(self, estimator: Predictor, df: DataFrame) -> PipelineModel:
        """Fit a Spark ML tree estimator and return it in a pipeline with its vector assembler."""
        feature_cols = self.getInputCols()
        label_col = self.getLabelCol()
        df = repartition_deterministically(
            df, feature_cols, label_col, self.getOrDefault("numTrees")
        )
        assembler = make_assembler(feature_cols)
        return PipelineModel(
            [assembler, estimator.setLabelCol(label_col).fit(assembler.transform(df))]
        )


class ColumnModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A model whose state is stored entirely in its parameters."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class TableModel(ColumnModel):
    """A model with a ``table`` that is saved as Parquet alongside its parameters."""

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model
