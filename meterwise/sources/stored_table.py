"""A Parquet table that is updated incrementally in batches."""

import json
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from meterwise.functions.clock import epoch_day
from meterwise.session import SEED, create_small_dataframe
from meterwise.sources.storage import Location, cached

_PARTITION_COLUMN = "first_day"
_MAX_PARTITION_DAYS = 64
_SMALL_TABLE_SPLITS = 8
# Appends compact a partition once it spans this many directories.
MAX_PIECES = 32
# Target rows per task when comparing new rows with existing ones.
RANGE_ROWS = 250_000
# Expected occurrences in the skew detection sample of a key with RANGE_ROWS rows.
_SKEW_SAMPLE_SIZE = 100

# Maps each partition to its data directories.
Layout = dict[str, list[str]]
# Takes a DataFrame and its grouping columns, and returns one row per group.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


def choose_partition_days(source_df: DataFrame) -> int:
    """Choose the number of days per partition for a table loaded from ``source_df``.

    A merge rewrites every affected partition, so large tables use daily partitions. Small tables
    use wider partitions to avoid creating many small files.
    """
    return max(
        1,
        _MAX_PARTITION_DAYS
        // (1 + source_df.rdd.getNumPartitions() // _SMALL_TABLE_SPLITS),
    )


class StoredTable:
    """A time-partitioned table that applies each batch ID exactly once.

    A batch writes the affected partitions to a new directory, then a small commit file listing
    each partition's current directories. Writes are atomic and idempotent: a failed batch leaves
    the table unchanged, and a replayed batch is skipped. Only one job may write at a time; other
    jobs see a snapshot from when they opened the table.
    """

    def __init__(
        self,
        table_dir: Location,
        schema: StructType,
        time_column: str | None,
        partition_days: int = 1,
    ):
        self._folder = table_dir
        self._commits = table_dir / "commits"
        self._schema = schema
        self._time_column = time_column
        self._commit_files = _commit_files(self._commits)
        latest_commit = self._read_commit(self.last_batch) if self._commit_files else {}
        self._partition_days = latest_commit.get("partition_days", partition_days)
        self._layout: Layout = latest_commit.get("layout", {})

    @classmethod
    def open(cls, table_dir: Location) -> "StoredTable":
        """Open an existing table at its latest commit."""
        commit_files = list(_commit_files(table_dir / "commits").values())
        if not commit_files:
            raise FileNotFoundError(f"no stored table in {table_dir.path}")
        commit = json.loads((table_dir / "commits" / commit_files[-1]).read_text())
        return cls(
            table_dir, StructType.fromJson(commit["schema"]), commit["time_column"]
        )

    @property
    def last_batch(self) -> str | None:
        """The ID of the last committed batch, or ``None`` if there are no commits."""
        return next(reversed(self._commit_files), None)

    def has_batch(self, batch_id: str) -> bool:
        return batch_id in self._commit_files

    def read(self) -> DataFrame:
        """Read all rows in the current snapshot."""
        return self._read(self._layout)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        return self._read_partitions(self._partitions_of(df))

    def append(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the rows this batch added, even if it was already committed."""
        if not self.has_batch(batch_id):
            self._add(batch_id, self._write(df))
        return self._read(self._read_commit(batch_id)["written"])

    def append_new(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but skip duplicates and existing rows. ``df`` must have no nulls."""
        if self.has_batch(batch_id):
            return self._read(self._read_commit(batch_id)["written"])
        columns = self._schema.names
        keys = [name for name in (self._time_column, "_digest") if name]

        def add_dedup_columns(input_df: DataFrame, is_stored: bool) -> DataFrame:
            return input_df.withColumns(
                {"_digest": F.hash(*columns), "_is_stored": F.lit(is_stored)}
            )

        def deduplicate(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
            grouped = input_df.groupBy(*dict.fromkeys([*columns, *group_keys]))
            return grouped.agg(F.max("_is_stored").alias("_is_stored"))

        with cached(df.select(columns)) as new_df:
            stored_df = add_dedup_columns(self.read_around(new_df), True)
            deduped_df = self._reduced(
                stored_df, add_dedup_columns(new_df, False), keys, deduplicate
            )
            self._add(
                batch_id, self._write_as_spread(deduped_df.filter(~F.col("_is_stored")))
            )
        return self._read(self._read_commit(batch_id)["written"])

    def merge(
        self,
        batch_id: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(stored_df, updates_df)``."""
        self._replace(
            batch_id,
            updates_df,
            lambda stored_df: self._write(merge_fn(stored_df, updates_df)),
        )

    def upsert(
        self,
        batch_id: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        reducer: Reducer,
    ) -> None:
        """Like :meth:`merge`, with ``reducer`` reducing rows with the same ``keys`` to one row.

        The keys must include the time column. One shuffle serves both the reduction and the write.
        """

        def reduce_and_write(stored_df: DataFrame) -> Layout:
            return self._write_as_spread(
                self._reduced(stored_df, updates_df, keys, reducer)
            )

        self._replace(batch_id, updates_df, reduce_and_write)

    def superseded_paths(self) -> list[str]:
        """List directories the current snapshot does not use, for a retention job to delete."""
        data_dir = self._folder / "data"
        existing_paths = {
            f"{data_dir.path}/{dir_name}/{partition}"
            for dir_name in data_dir.names()
            for partition in _list_partition_names(data_dir / dir_name)
        }
        return sorted(existing_paths - set(self._paths(self._layout)))

    def _add(self, batch_id: str, written: Layout) -> None:
        layout = self._compacted()
        updated = {
            partition: layout.get(partition, []) + dirs
            for partition, dirs in written.items()
        }
        self._commit(batch_id, layout | updated, written)

    def _replace(
        self,
        batch_id: str,
        updates_df: DataFrame,
        write_fn: Callable[[DataFrame], Layout],
    ) -> None:
        if self.has_batch(batch_id):
            return
        with cached(updates_df):
            affected = self._partitions_of(updates_df)
            written = write_fn(self._read_partitions(affected))
        unchanged = {
            partition: dirs
            for partition, dirs in self._layout.items()
            if partition not in affected
        }
        self._commit(batch_id, unchanged | written, written)

    def _reduced(
        self,
        stored_df: DataFrame,
        new_df: DataFrame,
        keys: Sequence[str],
        reducer: Reducer,
    ) -> DataFrame:
        """Reduce stored and new rows by key, range-partitioned by time for the subsequent write.

        A key cannot be split across ranges, so skewed keys are pre-aggregated.
        """
        key = F.xxhash64(*keys)
        day_counts, skewed_keys = self._census(stored_df.unionByName(new_df), key)
        if skewed_keys:
            is_skewed = key.isin(skewed_keys)
            new_df = new_df.filter(~is_skewed).unionByName(
                reducer(new_df.filter(is_skewed), keys)
            )
        return reducer(
            self._in_ranges(stored_df.unionByName(new_df), key, day_counts),
            [*keys, "_range"],
        )

    def _census(self, df: DataFrame, key: Column) -> tuple[dict[int, int], list[int]]:
        """Count rows per day and sample for keys exceeding ``RANGE_ROWS``, in a single pass."""
        sample_fraction = min(1.0, _SKEW_SAMPLE_SIZE / RANGE_ROWS)
        sampled_key = F.when(F.rand(SEED) < sample_fraction, key)
        is_skewed = F.col("key").isNotNull() & (
            F.col("n") > sample_fraction * RANGE_ROWS
        )
        counts = (
            df.select(self._range_day().alias("day"), sampled_key.alias("key"))
            .groupingSets([["day"], ["key"]], "day", "key")
            .agg(F.count("*").alias("n"), (F.grouping("day") == 0).alias("is_day"))
            .filter(F.col("is_day") | is_skewed)
            .collect()
        )
        day_counts = dict(sorted((row.day, row.n) for row in counts if row.is_day))
        return day_counts, [row.key for row in counts if not row.is_day]

    def _in_ranges(
        self, df: DataFrame, key: Column, day_counts: dict[int, int]
    ) -> DataFrame:
        """Assign each row a ``_range`` ID and repartition to one task per range.

        A row's position is its day's cumulative row offset plus an offset from its hashed ``key``.
        Positions are split into equal ranges. This avoids the extra scan that Spark's range
        partitioning needs to find its bounds.
        """
        n_rows = sum(day_counts.values())
        n_ranges = 1 + n_rows // RANGE_ROWS
        day_spans = zip(
            day_counts, accumulate(day_counts.values(), initial=0), day_counts.values()
        )
        lookup_df = create_small_dataframe(
            df.sparkSession, day_spans, "_day int, _start long, _size long"
        )
        position = F.col("_start") + F.pmod(key, F.col("_size"))
        return (
            df.join(F.broadcast(lookup_df), self._range_day() == F.col("_day"), "left")
            .select(
                *df.columns,
                (position * n_ranges / max(n_rows, 1)).cast("int").alias("_range"),
            )
            .repartitionById(n_ranges, "_range")
        )

    def _day(self) -> Column:
        is_date = isinstance(self._schema[self._time_column].dataType, DateType)
        return (
            F.unix_date(self._time_column) if is_date else epoch_day(self._time_column)
        )

    def _range_day(self) -> Column:
        """Return the epoch day used for range partitioning, or 0 for rows without a time."""
        return (
            F.lit(0) if self._time_column is None else F.coalesce(self._day(), F.lit(0))
        )

    def _partition(self) -> Column:
        if self._time_column is None:
            return F.lit("any")
        day = self._day()
        return F.date_from_unix_date(day - F.pmod(day, self._partition_days)).cast(
            "string"
        )

    def _partitions_of(self, df: DataFrame) -> set[str]:
        days = df.select(self._partition()).distinct().collect()
        return {f"{_PARTITION_COLUMN}={day}" for (day,) in days}

    def _paths(self, layout: Layout) -> list[str]:
        data_dir = (self._folder / "data").path
        return [
            f"{data_dir}/{name}/{partition}"
            for partition, dirs in layout.items()
            for name in dirs
        ]

    def _read(self, layout: Layout) -> DataFrame:
        spark = self._folder.spark
        if not layout:
            return spark.createDataFrame([], self._schema).limit(0)
        reader = spark.read.schema(self._schema).option("recursiveFileLookup", True)
        return reader.parquet(*self._paths(layout))

    def _read_partitions(self, partitions: set[str]) -> DataFrame:
        stored_partitions = sorted(partitions & self._layout.keys())
        return self._read(
            {partition: self._layout[partition] for partition in stored_partitions}
        )

    def _write(self, df: DataFrame) -> Layout:
        partitioned_df = df.select(
            *self._schema.names, self._partition().alias(_PARTITION_COLUMN)
        )
        return self._write_as_spread(
            partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        )

    def _write_as_spread(self, df: DataFrame) -> Layout:
        dir_name = uuid.uuid4().hex
        target_dir = self._folder / "data" / dir_name
        partitioned_df = df.select(
            *self._schema.names, self._partition().alias(_PARTITION_COLUMN)
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(target_dir.path)
        return {
            partition: [dir_name] for partition in _list_partition_names(target_dir)
        }

    def _compacted(self) -> Layout:
        """Compact partitions fragmented by appends and return the resulting layout."""
        fragmented = {
            partition
            for partition, dirs in self._layout.items()
            if len(dirs) >= MAX_PIECES
        }
        return self._layout | (
            self._write(self._read_partitions(fragmented)) if fragmented else {}
        )

    def _commit(self, batch_id: str, layout: Layout, written: Layout) -> None:
        commit = {
            "schema": self._schema.jsonValue(),
            "time_column": self._time_column,
            "partition_days": self._partition_days,
            "layout": layout,
            "written": written,
        }
        file_name = f"{len(self._commit_files):010d}-{batch_id}.json"
        (self._commits / file_name).write_text(json.dumps(commit))
        self._commit_files[batch_id], self._layout = file_name, layout

    def _read_commit(self, batch_id: str) -> dict:
        return json.loads((self._commits / self._commit_files[batch_id]).read_text())


def _commit_files(commits_dir: Location) -> dict[str, str]:
    """Map each committed batch ID to its commit file name, oldest first."""
    file_names = [name for name in commits_dir.names() if name.endswith(".json")]
    return {name.removesuffix(".json").partition("-")[2]: name for name in file_names}


def _list_partition_names(directory: Location) -> list[str]:
    return [
        name for name in directory.names() if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
