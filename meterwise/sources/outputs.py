"""Publish a job's outputs atomically.

Each run writes to its own directory and adds a completion marker last. Readers use the latest
completed run, so a new run supersedes the previous one atomically, incomplete runs are never
visible, and existing data is never overwritten.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from meterwise.session import map_concurrently
from meterwise.sources.storage import Location, resolve_output_dir

_RUN_PREFIX = "run-"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """The output tables and models of a single job run."""

    folder: Location

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = (self.folder / name).path
        df.write.parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        written_dfs = map_concurrently(
            self.folder.spark, lambda table: self.write(*table), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def has(self, name: str) -> bool:
        return (self.folder / name).exists()

    def save_model(self, name: str, model: Transformer) -> None:
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
        pipeline.save((self.folder / name).path)

    def load_model(self, name: str) -> PipelineModel:
        return PipelineModel.load((self.folder / name).path)


@contextmanager
def publish(spark: SparkSession, output_dir: str | None = None) -> Iterator[Run]:
    """Start a new run in ``output_dir`` and commit it if the block exits without an exception."""
    name = f"{_RUN_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    run = Run(resolve_output_dir(spark, output_dir) / name)
    yield run
    (run.folder / _COMPLETE).write_text("")


def get_latest_run(spark: SparkSession, output_dir: str) -> Run | None:
    """Return the latest completed run in ``output_dir``, or ``None`` if there is none."""
    folder = Location(spark, output_dir)
    runs = (
        Run(folder / name)
        for name in reversed(folder.names())
        if name.startswith(_RUN_PREFIX)
    )
    return next((run for run in runs if run.has(_COMPLETE)), None)
