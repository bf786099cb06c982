"""Read input tables as streams and run streaming queries to completion.

A streaming job stores its tables and checkpoints in one directory. Each run processes the data that
has arrived since the previous run in several micro-batches, then stops. An interrupted job resumes
from the batch it was processing.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterwise.sources.outputs import Run, get_latest_run, publish
from meterwise.sources.storage import Location, list_input_files, resolve_output_dir
from meterwise.sources.stored_table import StoredTable, choose_partition_days
from meterwise.sources.tables import choose_parse_partitions, read_table, table_path

N_BATCHES = 3
_MAX_FILES_PER_BATCH = 2_000

# Sort keys that order each table's rows by arrival.
_ARRIVAL_ORDER_COLUMNS = {
    "meter_readings": ("received_at", "reading_id"),
    "reading_files": ("landed_at", "file_id"),
    "demand_responses": ("fetched_at", "response_id"),
    "classifier_scores": ("scored_at", "score_id"),
}


class StreamingJob:
    """Manages the sources, stored tables and sinks of a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, n_batches: int
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._n_batches = n_batches
        self._folder = resolve_output_dir(spark, output_dir)
        self._partition_widths: list[int] = []
        self._writers: list[DataStreamWriter] = []

    def source(self, table_name: str) -> DataFrame:
        """Stream a table with its declared schema, splitting its current files into ``n_batches``.

        A directory is streamed in place. Files processed by earlier runs are skipped, so they can
        safely be deleted. A single-file table is first staged as multiple files.
        """
        df = read_table(self._spark, self._data_dir, table_name)
        source = Location(self._spark, table_path(self._data_dir, table_name))
        path = (
            source.path
            if source.is_folder()
            else self._landed(table_name, df, source.version())
        )
        self._partition_widths.append(choose_partition_days(df))
        n_files = list_input_files(
            self._spark.read.schema(df.schema).parquet(path)
        ).count()
        files_per_batch = min(
            math.ceil(n_files / self._n_batches), _MAX_FILES_PER_BATCH
        )
        reader = self._spark.readStream.schema(df.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def prepared(self, name: str, prepare_fn: Callable[[Run], object]) -> Run:
        """Return the artifacts saved by ``prepare_fn``, calling it only if none exist yet."""
        path = (self._folder / name).path
        run = get_latest_run(self._spark, path)
        if run is None:
            with publish(self._spark, path) as run:
                prepare_fn(run)
        return run

    def table(
        self,
        name: str,
        template_df: DataFrame,
        time_column: str | None,
        partition_days: int | None = None,
    ) -> StoredTable:
        """Return the job's stored table called ``name``, using the schema of ``template_df``."""
        days_per_partition = partition_days or min(self._partition_widths)
        return StoredTable(
            self._folder / name, template_df.schema, time_column, days_per_partition
        )

    def append(self, name: str, stream_df: DataFrame) -> Callable[[], DataFrame]:
        """Register an exactly-once Parquet sink and return a function that reads its output."""
        path = (self._folder / name).path
        self._add(name, stream_df.writeStream.format("parquet").option("path", path))
        return lambda: self._spark.read.schema(stream_df.schema).parquet(path)

    def on_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_fn: Callable[[str, DataFrame], object],
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's ID and data. IDs are stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(str(batch_id), batch_df)

        self._add(name, stream_df.writeStream.foreachBatch(process_batch))

    def run(self) -> None:
        """Run all streaming queries concurrently until they have processed the available data."""
        queries = []
        try:
            for writer in self._writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _landed(self, table_name: str, df: DataFrame, version: str) -> str:
        """Stage a single-file table as multiple files in arrival order and return their glob.

        Each new ``version`` of the file adds only the rows that have not been staged yet.
        """
        staging_dir = self._folder / f"{table_name}_parts"
        pattern = (staging_dir / "*").path
        if not (staging_dir / version).exists():
            n_partitions = self._n_batches * max(choose_parse_partitions(df), 1)
            if staging_dir.names():
                df = df.exceptAll(self._spark.read.schema(df.schema).parquet(pattern))
            temp_dir = self._folder / f"{table_name}_draft-{uuid.uuid4().hex}"
            df.repartitionByRange(
                n_partitions, *_ARRIVAL_ORDER_COLUMNS[table_name]
            ).write.parquet(temp_dir.path)
            temp_dir.rename_to(staging_dir / version)
        return pattern

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_dir = self._folder / "checkpoints" / name
        self._writers.append(writer.option("checkpointLocation", checkpoint_dir.path))
