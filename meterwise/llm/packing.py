"""Pack documents into training sequences so that related documents share a context window."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_rows_by_bytes,
    rows_of,
    slice_text_arrays,
)
from meterwise.llm.bm25 import ShardIndex, TermStatistics, term_slots
from meterwise.llm.corpus import CachedBroadcast, select_id_and_text, row_hash
from meterwise.llm.ranges import range_partition_id, sample_splitters
from meterwise.llm.subwords import SubwordEncoder
from meterwise.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from meterwise.session import SEED

_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
_SHARDS_PER_RANGE = 2
_MAX_RANGES = 50_000


def pack_sequences(
    docs: DataFrame,
    encoder: SubwordEncoder,
    sequence_tokens: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``sequence_tokens`` tokens.

    The corpus is sorted by an IDF-weighted MinHash to cluster similar texts, then split into
    shards of ``shard_bytes``, each with its own BM25 index. Each sequence starts with a seed
    document and is filled with its top-scoring unused neighbours. The document that overflows is
    split, and its remainder seeds the next sequence. Only the last sequence of a key range can be
    incomplete.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` (unique but not
    consecutive) and ``offset`` in that sequence. Null or empty text encodes to just the end token.
    All rows are packed, including duplicates and rows with a null id. Score ties are broken by
    position in the shard, and the result is independent of input partitioning and order.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be at least 1")
    rows = select_id_and_text(docs)
    statistics = TermStatistics.of(rows)
    # Salt the key with the row hash so heavily duplicated texts can span multiple ranges.
    key = F.concat(_topic_key(docs.sparkSession, statistics), F.hex(row_hash()))
    splitters = sample_splitters(
        rows, key, _SHARDS_PER_RANGE * shard_bytes, _MAX_RANGES
    )
    broadcast_state = CachedBroadcast(docs.sparkSession, (encoder, statistics))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_rows in groupby(
            rows_of(batches, "text"), itemgetter("range")
        ):
            token_offset = 0
            for shard in chunk_rows_by_bytes(range_rows, "text", shard_bytes):
                segments = _pack_shard(
                    shard, *broadcast_state.value, sequence_tokens, token_offset
                )
                token_offset += int(segments["length"].sum())
                segments["sequence_id"] += range_id << 32
                yield pa.record_batch(segments)

    return (
        rows.withColumn("key", key)
        .withColumn("range", range_partition_id("key", splitters))
        .repartition("range")
        .sortWithinPartitions("key", "doc_id")
        .select("range", "doc_id", F.col("text").cast("binary"))
        .mapInArrow(pack_partition, _SCHEMA)
    )


def assemble_sequences(
    segments: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_sequences` into one row per training sequence.

    ``doc_ids`` lists the documents in order, and ``offsets`` holds their start positions for
    cross-document attention masking. ``ids`` holds ``n_tokens`` token ids, right-padded with
    ``pad_id`` to length ``pad_to``. Longer sequences are never truncated.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = np.array(pad_id, "<u4").tobytes()
    n_bytes = (F.greatest("n_tokens", F.lit(pad_to)) * len(padding)).cast("int")
    return (
        segments.groupBy("sequence_id")
        .agg(ordered, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            "n_tokens",
            F.rpad(token_ids, n_bytes, F.lit(padding)).alias("ids"),
        )
    )


def retrieval_order(
    index: ShardIndex, sizes: np.ndarray, seq_len: int, token_offset: int
) -> np.ndarray:
    """Return document indices in packing order, given their token counts and a starting offset."""
    order, remaining = [0], np.arange(1, len(sizes))
    token_offset += sizes[0]
    while len(remaining):
        ranking = np.argsort(-index.scores(order[-1])[remaining], kind="stable")
        n_needed = (
            np.searchsorted(
                sizes[remaining[ranking]].cumsum(), seq_len - token_offset % seq_len
            )
            + 1
        )
        selected = remaining[ranking[:n_needed]]
        order.extend(selected)
        token_offset += sizes[selected].sum()
        remaining = np.delete(remaining, ranking[:n_needed])
    return np.array(order)


def _pack_shard(
    shard: list[dict],
    encoder: SubwordEncoder,
    statistics: TermStatistics,
    seq_len: int,
    token_offset: int,
) -> dict:
    """Pack one shard into segment columns, after ``token_offset`` tokens from earlier shards."""
    texts = pa.array([row["text"] for row in shard], pa.large_binary())
    ids, id_offsets = encoder.encode(texts)
    sizes = np.diff(id_offsets)
    order = retrieval_order(ShardIndex(texts, statistics), sizes, seq_len, token_offset)
    stream = np.concatenate(
        [ids[id_offsets[doc] : id_offsets[doc + 1]] for doc in order]
    )
    doc_starts = sizes_to_offsets(sizes[order])
    boundaries = np.union1d(
        doc_starts, np.arange(-token_offset % seq_len, len(stream), seq_len)
    )
    doc_positions = np.searchsorted(doc_starts, boundaries[:-1], side="right") - 1
    return {
        "doc_id": pa.array([row["doc_id"] for row in shard], pa.int64()).take(
            order[doc_positions]
        ),
        "start": boundaries[:-1] - doc_starts[doc_positions],
        "length": np.diff(boundaries),
        "ids": to_binary_array(stream.astype("<u4"), boundaries).cast(pa.binary()),
        "doc_tokens": sizes[order[doc_positions]],
        "sequence_id": (token_offset + boundaries[:-1]) // seq_len,
        "offset": (token_offset + boundaries[:-1]) % seq_len,
    }


def _topic_key(spark: SparkSession, statistics: TermStatistics) -> Column:
    """Return an IDF-weighted MinHash of each text's words as eight hex digits.

    Words that occur in only one document are ignored, since they cannot link it to any other.
    """
    draws = np.random.default_rng(SEED).exponential(size=len(statistics.frequencies))
    priorities = np.where(
        statistics.frequencies > 1, draws / statistics.idf(slice(None)), np.inf
    )
    broadcast_priorities = CachedBroadcast(spark, priorities.astype(np.float32))

    @F.arrow_udf("int")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_arrays(batches):
            words = Words(texts, PUNCTUATION_SPLIT_TABLE)
            min_priority = np.full(len(texts), np.inf, np.float32)
            nonempty = np.flatnonzero(words.counts)
            word_priorities = broadcast_priorities.value[term_slots(words.hashes())]
            min_priority[nonempty] = np.minimum.reduceat(
                word_priorities, words.offsets[nonempty]
            )
            yield pa.array(min_priority.view(np.int32))

    return F.lpad(F.hex(compute_minhash("text")), 8, "0")
