"""Hadoop file system utilities, and helpers for checkpointing, caching and broadcast joins."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum row count for broadcasting a lookup table. Assumes narrow rows.
MAX_BROADCAST_ROWS = 1_000_000


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob. Filtering happens in the JVM."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def version(self) -> str:
        """Return a version string of the file's modification time and size, to detect rewrites."""
        status = self._fs.getFileStatus(self._path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def rename_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def make_scratch(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        scratch_dir = self / f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(scratch_dir._path)
        self._fs.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``rows``, including empty files.

    The listing stays in the JVM; ``DataFrame.inputFiles`` would fetch the paths one at a time.
    """
    spark = rows.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder), spark).toDF(
        "path"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    return Location(
        spark, output_dir or f"{get_checkpoint_dir(spark)}/meterwise-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory for this application's temporary data."""
    return (Location(spark, get_checkpoint_dir(spark)).make_scratch() / "data").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the checkpoint directory so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet: slower to write, but allows column pruning."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def apply_broadcast_hint(
    rows: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a lookup table if ``n_rows`` is at most ``max_rows``.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(rows) if n_rows <= max_rows else rows.hint("merge")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint and count ``rows``, then pass them to :func:`apply_broadcast_hint`."""
    rows = checkpoint(rows)
    return apply_broadcast_hint(rows, rows.count(), max_rows)
