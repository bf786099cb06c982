"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003).
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.corpus import CachedBroadcast, row_hash
from meterwise.session import SEED

# Bounds the size of the row count arrays broadcast to tasks. Past this cap, partitions get larger.
_MAX_PARTITIONS = 2**18


def draw_hypergeometric(
    rng: np.random.Generator, sizes: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the count from each group in ``sizes``.

    Items are independently added or removed until exactly ``n`` are selected. Each step treats all
    items symmetrically, so the distribution is exact. Unlike NumPy's sampler, this supports more
    than a billion items.
    """
    counts = np.zeros_like(sizes)
    while deficit := n - int(counts.sum()):
        pool = sizes - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def sample_allocation_row(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Return the number of rows that partition ``source`` sends to each target partition.

    The sources are repeatedly bisected, and a seeded draw splits the target capacity between the
    halves. Each task can thus derive its own row of the same matrix without materializing it.
    """
    low, high = 0, len(source_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = draw_hypergeometric(
            rng, target_sizes, int(source_sizes[low:middle].sum())
        )
        if source < middle:
            high, target_sizes = middle, lower_counts
        else:
            low = middle
            target_sizes = target_sizes - lower_counts
    return target_sizes


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = SEED, partition_rows: int = 2000
) -> DataFrame:
    """Shuffle ``docs`` uniformly, assigning each row a ``shard`` and a consecutive ``slot`` in it.

    Shard sizes differ by at most one row. Each source partition is permuted and distributed
    according to its row of the communication matrix, then each target partition is permuted again.
    Source partitions are assigned by row hash, so the result is independent of input partitioning,
    row order and task retries. Each shard is split into partitions of about ``partition_rows``
    rows, so it does not have to fit in a single task.

    Every row gets its own slot, including duplicates and rows with a null id or text. Input columns
    named ``shard`` or ``slot`` are replaced; all others are passed through unchanged.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    n_rows = docs.count()
    n_sources = min(max(1, -(-n_rows // partition_rows)), _MAX_PARTITIONS)
    parts_per_shard = -(-n_sources // n_shards)
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), row_hash().alias("hash")
    )

    def random_key(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), F.lit(seed), "hash")

    def random_rank(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(
            random_key(partition_col), "row.doc_id"
        )
        return F.row_number().over(window).cast("long") - 1

    rows = rows.withColumn("source", F.pmod(random_key("partition"), F.lit(n_sources)))
    source_sizes = np.zeros(n_sources, np.int64)
    for source, size in rows.groupBy("source").count().collect():
        source_sizes[source] = size

    # Target t holds global positions t, t + n_targets, ...; position p maps to slot p // n_shards.
    n_targets = n_shards * parts_per_shard
    target_sizes = n_rows // n_targets + (np.arange(n_targets) < n_rows % n_targets)
    lookup_target = _build_target_lookup(
        CachedBroadcast(docs.sparkSession, (source_sizes, target_sizes)), seed
    )
    assigned = rows.withColumn("rank", random_rank("source")).select(
        "row", "hash", lookup_target("source", "rank").alias("target")
    )
    return assigned.select(
        "row.*",
        (F.col("target") % n_shards).cast("int").alias("shard"),
        (
            random_rank("target") * parts_per_shard
            + F.floor(F.col("target") / n_shards)
        ).alias("slot"),
    )


def _build_target_lookup(broadcast_sizes: CachedBroadcast, seed: int):
    """Build a UDF that maps a row's source partition and rank within it to a target partition."""

    @F.arrow_udf("long")
    def lookup_target(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_boundaries(source: int) -> np.ndarray:
            return sample_allocation_row(*broadcast_sizes.value, source, seed).cumsum()

        for batch in batches:
            sources, ranks = (column.to_numpy() for column in batch)
            targets = np.empty(len(ranks), np.int64)
            for source in np.unique(sources):
                mask = sources == source
                targets[mask] = np.searchsorted(
                    get_boundaries(int(source)), ranks[mask], side="right"
                )
            yield pa.array(targets)

    return lookup_target
