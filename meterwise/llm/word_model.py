"""A word unigram model with exact counts over a vocabulary of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.batches import sizes_to_offsets, slice_batches
from meterwise.llm.corpus import materialize
from meterwise.llm.words import WHITESPACE_SPLIT_TABLE, Words, WordTable

# Columns produced by ``CommonWords.partial_scores`` and consumed by ``WordModel.complete``.
PARTIAL_SCORES_SCHEMA = (
    "n_words long, n_common long, common_logs double, rare_words array<binary>"
)

_SMOOTHING = 0.5
# A task aggregates and flushes its word counts once it has buffered this many rows.
_MAX_PENDING_COUNTS = 1_000_000


class CommonWords:
    """Lookup table of the most frequent words and the log10 of their smoothed counts."""

    def __init__(self, words: pa.Array, counts: np.ndarray):
        self._table = WordTable(len(words).bit_length() + 2)
        self._logs = np.append(
            0, np.log10(counts[self._table.enter(words)] + _SMOOTHING)
        )

    def partial_scores(self, texts: pa.Array) -> dict:
        """Return each text's partial score from common words, along with its unscored words."""
        words = Words(texts, WHITESPACE_SPLIT_TABLE)
        values = words.values()
        text_indices = words.owners()
        word_ids = self._table.numbers(values, words.hashes())
        rare_indices = np.flatnonzero(word_ids == 0)
        n_rare = np.bincount(text_indices[rare_indices], minlength=len(texts))
        log_sums = np.bincount(text_indices, self._logs.take(word_ids), len(texts))
        return {
            "n_words": words.counts,
            "n_common": words.counts - n_rare,
            "common_logs": log_sums.astype(np.float64),
            "rare_words": pa.ListArray.from_arrays(
                sizes_to_offsets(n_rare), values.take(rare_indices).cast(pa.binary())
            ),
        }


class WordModel:
    """Unigram counts over ``texts``, with one end token per text and add-0.5 smoothing.

    Words are split on ASCII whitespace, with A to Z lower-cased. Up to ``max_common`` frequent
    words are looked up map-side; the rest are joined with the counts table. This avoids shuffle
    skew from frequent words while keeping every count exact.
    """

    def __init__(self, texts: DataFrame, max_common: int):
        partial_counts = texts.select("text").mapInArrow(
            _count_words, "word binary, n long"
        )
        self._counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        self._n_texts = texts.count()
        freq_bucket = F.floor(8 * F.log2("n"))
        histogram = sorted(
            self._counts.groupBy(freq_bucket).agg(F.count("*"), F.sum("n")).collect()
        )
        self.n_tokens = self._n_texts + sum(n_tokens for _, _, n_tokens in histogram)
        n_words = sum(n_words for _, n_words, _ in histogram)
        self._n_distinct = n_words + (self._n_texts > 0)

        min_bucket = 0
        for bucket, bucket_size, _ in histogram:
            if n_words > max_common:
                min_bucket, n_words = bucket + 1, n_words - bucket_size
        common = (
            self._counts.filter(freq_bucket >= min_bucket)
            .toArrow()
            .sort_by([("n", "descending")])
        )
        words = common["word"].cast(pa.large_binary()).combine_chunks()
        self.common = CommonWords(words, common["n"].to_numpy())

    def complete(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Add rare-word scores and return ``n_tokens``, ``n_known`` and ``base_score`` per key."""
        rare_scores = (
            partial_scores.select(key, F.explode("rare_words").alias("word"))
            .join(self._counts.hint("shuffle_hash"), "word", "left")
            .groupBy(key)
            .agg(
                F.count("n").alias("n_rare_known"),
                F.sum(F.log10(F.coalesce("n", F.lit(0)) + _SMOOTHING)).alias(
                    "rare_logs"
                ),
            )
        )
        n_tokens = F.col("n_words") + 1
        n_known = (
            F.col("n_common")
            + F.coalesce("n_rare_known", F.lit(0))
            + min(self._n_texts, 1)
        )
        log_sum = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
        log_end_count = math.log10(self._n_texts + _SMOOTHING)
        log_normalizer = math.log10(self.n_tokens + _SMOOTHING * (self._n_distinct + 1))
        return partial_scores.join(rare_scores, key, "left").select(
            key,
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_sum + log_end_count - n_tokens * log_normalizer).alias("base_score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    pending = []
    for batch in slice_batches(batches):
        counts = (
            Words(batch["text"], WHITESPACE_SPLIT_TABLE)
            .values()
            .cast(pa.binary())
            .value_counts()
        )
        pending.append(pa.record_batch(counts.flatten(), ["word", "n"]))
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)
