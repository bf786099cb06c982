"""Store token ids in ORC files that support stripe-level reads and lookups by document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.batches import sizes_to_offsets, slice_batches
from meterwise.llm.corpus import CachedBroadcast, select_id_and_text, row_hash
from meterwise.llm.subwords import SubwordEncoder
from meterwise.session import create_small_dataframe

# ``part`` is the file's partition index, and ``offset`` is the row's token offset within that part.
_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_ROW_INDEX_STRIDE = 1000


def write_token_files(
    docs: DataFrame, path: str, encoder: SubwordEncoder, stripe_bytes: int = 16 << 20
) -> None:
    """Tokenize ``docs`` and write one row per document to ``path``, sorted by ``doc_id``.

    ORC stores the token ids with integer run-length encoding, in stripes that can be read in
    parallel. Each 1,000-row group has min/max statistics and a Bloom filter on ``doc_id``, so
    lookups can skip files, stripes and row groups using metadata alone.

    Null or empty text encodes to just the end token. Null ids sort first, and rows with duplicate
    ids are all written, ordered by row hash. Fails if ``path`` already exists.
    """
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "offset": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
                }
            )
            token_offset += len(ids)

    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        select_id_and_text(docs)
        .repartitionByRange("doc_id", row_hash())
        .sortWithinPartitions("doc_id", row_hash())
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode_partition, _SCHEMA)
        .write.options(**options)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    rows = spark.read.schema(_SCHEMA).orc(path)
    part_sizes = sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = zip(
        [part for part, _ in part_sizes],
        sizes_to_offsets([size for _, size in part_sizes]).tolist(),
    )
    # Small enough to broadcast: one row per write task.
    part_starts = F.broadcast(
        create_small_dataframe(spark, starts, "part int, part_start long")
    )
    return rows.join(part_starts, "part").select(
        "doc_id",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )
