"""Train a causal self-attention model on a corpus and use it to score every document."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.attention import Architecture, AttentionModel
from meterwise.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    chunk_rows_by_bytes,
    rows_of,
    slice_batches,
    sum_partition_vectors,
)
from meterwise.llm.corpus import (
    CachedBroadcast,
    select_id_and_text,
    row_hash,
    materialize,
)
from meterwise.llm.subwords import SubwordEncoder
from meterwise.llm.word_model import PARTIAL_SCORES_SCHEMA, WordModel
from meterwise.session import SEED

# The number of shards grows by this factor with each training round.
_GROWTH_FACTOR = 8
_LEARNING_RATE = 0.03
_CHUNK_BYTES = 8 << 20


def score_language(
    docs: DataFrame,
    encoder: SubwordEncoder,
    held_out: Column | None = None,
    architecture: Architecture = Architecture(),
    shard_words: int = 500_000,
    max_common_words: int = 2**19,
    seed: int = SEED,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Training makes a single pass over the tokens. Documents are hash-partitioned into shards of
    about ``shard_words`` words. In each round, every shard trains its own replica of the model and
    the weights are averaged (federated averaging; McMahan et al., 2017). Each round has eight times
    as many shards as the last, so even a large corpus needs few rounds. The model depends on the
    training rows and the seed, not on their physical layout.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (the model's log10
    probability of the text's ``n_subwords`` ids) and ``base_score`` (a :class:`WordModel` baseline
    over its ``n_tokens`` words and end token, of which ``n_known`` occur among the
    ``train_tokens``).

    A null or empty text consists of only the end token. Duplicate rows are each used for training
    and each scored, a null id is treated like any other id, and a null ``held_out`` counts as
    false. With no training rows, the model is uniform.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = select_id_and_text(
        docs, is_held_out.alias("held_out"), row_hash().alias("row_hash")
    )
    word_model = WordModel(texts.filter(~F.col("held_out")), max_common_words)
    n_shards = max(1, -(-word_model.n_tokens // shard_words))
    round_starts = [0]
    while (next_start := _GROWTH_FACTOR * round_starts[-1] + 1) < n_shards:
        round_starts.append(next_start)

    round_index = (
        F.size(F.filter(F.lit(round_starts), lambda start: start <= F.col("shard"))) - 1
    )
    encoded = materialize(
        _encode_documents(texts, encoder, word_model)
        .withColumn("row_no", F.monotonically_increasing_id())
        .withColumn("shard", F.pmod("row_hash", F.lit(n_shards)))
        .withColumn("round", F.when(~F.col("held_out"), round_index).otherwise(-1)),
        "round",
    )
    subword_counts = _count_subwords(encoded.filter(F.col("round") >= 0), encoder)
    model = AttentionModel(subword_counts, encoder.end_id, architecture, seed)
    for round_index in range(len(round_starts)):
        shards = encoded.filter(F.col("round") == round_index)
        learning_rate = _LEARNING_RATE / (1 + round_index)
        model.weights = _train_and_average_weights(
            shards, model, encoder.dtype, learning_rate, seed
        )

    return (
        _score_documents(encoded, model, encoder.dtype)
        .join(word_model.complete(encoded, "row_no"), "row_no")
        .withColumn("train_tokens", F.lit(word_model.n_tokens).cast("long"))
        .select(
            *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
            *("base_score", "score", "n_subwords"),
        )
    )


def _encode_documents(
    texts: DataFrame, encoder: SubwordEncoder, word_model: WordModel
) -> DataFrame:
    """Replace each row's text with its subword ``ids`` and the word model's partial scores."""
    broadcast_models = CachedBroadcast(texts.sparkSession, (encoder, word_model.common))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            subword_encoder, common_words = broadcast_models.value
            columns = {name: batch[name] for name in ("doc_id", "held_out", "row_hash")}
            columns["ids"] = to_binary_array(
                *subword_encoder.encode(batch["text"])
            ).cast(pa.binary())
            yield pa.record_batch(columns | common_words.partial_scores(batch["text"]))

    schema = f"doc_id long, held_out boolean, row_hash long, ids binary, {PARTIAL_SCORES_SCHEMA}"
    return texts.mapInArrow(encode_batches, schema)


def _unpack_arrays(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    buffer, offsets = get_bytes_and_offsets(packed)
    return buffer.view(dtype), offsets // dtype.itemsize


def _count_subwords(encoded: DataFrame, encoder: SubwordEncoder) -> np.ndarray:
    vocab_size, dtype = encoder.n_ids, encoder.dtype

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "ids"):
            yield np.bincount(
                _unpack_arrays(batch["ids"], dtype)[0], minlength=vocab_size
            )

    return sum_partition_vectors(encoded.select("ids"), count_ids, vocab_size)


def _train_and_average_weights(
    shards: DataFrame,
    model: AttentionModel,
    dtype: np.dtype,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train a model replica on each shard and average the replicas, weighted by token count."""
    broadcast_model = CachedBroadcast(shards.sparkSession, model)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shard, shard_rows in groupby(rows_of(batches, "ids"), itemgetter("shard")):
            global_model = broadcast_model.value
            weights, n_tokens = global_model.weights, 0
            for chunk in chunk_rows_by_bytes(shard_rows, "ids", _CHUNK_BYTES):
                ids, offsets = _unpack_arrays(
                    pa.array([row["ids"] for row in chunk]), dtype
                )
                weights = global_model.trained(
                    weights,
                    global_model.windows(ids, offsets),
                    learning_rate,
                    seed + shard,
                )
                n_tokens += len(ids)
            yield n_tokens * np.append(weights.astype(np.float64), 1)

    sorted_shards = shards.repartition("shard").sortWithinPartitions(
        "shard", "row_hash"
    )
    weighted_sum = sum_partition_vectors(
        sorted_shards.select("shard", "ids"), train_shards, len(model.weights) + 1
    )
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else model.weights
    )


def _score_documents(
    encoded: DataFrame, model: AttentionModel, dtype: np.dtype
) -> DataFrame:
    broadcast_model = CachedBroadcast(encoded.sparkSession, model)
    passthrough_columns = ("row_no", "doc_id", "held_out")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, offsets = _unpack_arrays(batch["ids"], dtype)
            columns = {name: batch[name] for name in passthrough_columns}
            columns["score"] = broadcast_model.value.log10_probabilities(ids, offsets)
            yield pa.record_batch(columns | {"n_subwords": np.diff(offsets)})

    schema = "row_no long, doc_id long, held_out boolean, score double, n_subwords long"
    return encoded.select(*passthrough_columns, "ids").mapInArrow(score_batches, schema)
