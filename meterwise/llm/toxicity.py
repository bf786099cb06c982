"""Toxicity scoring with a learned lexicon, fuzzy matching and context features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.abuse_signals import SIGNALS, Lexicon, normalize_words, split_words
from meterwise.llm.batches import sizes_to_offsets, slice_batches, slice_text_arrays
from meterwise.llm.corpus import (
    CachedBroadcast,
    select_id_and_text,
    materialize,
    text_or_empty,
)
from meterwise.llm.fuzzy_lexicon import FuzzyLexicon
from meterwise.sources.storage import broadcast_if_small

# Prior means: the intercept, then one weight per signal. Without labels, a text is toxic if it
# contains one unquoted term, or a misspelled term that targets someone.
_PRIOR_WEIGHTS = np.array([-3.0, 5.0, 2.5, 0.0, 2.5, 0.5, 1.0])
# A candidate term must occur in at least two toxic examples, with toxic:clean odds of at least 4.
_MIN_SUPPORT = 2
_MIN_ODDS = 4
_VOTES_PER_EXAMPLE = 2
# Accept a candidate with too few votes if its counts are at most this likely for a benign word.
_SIGNIFICANCE_LEVEL = 1e-4
# Model size limits.
_MAX_TERM_BYTES = 48
_MAX_CANDIDATES = 20_000
_MAX_ALLOWLIST_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression ``weights`` for its signals."""

    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(_design_matrix(self.lexicon.signals(texts)) @ self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labelled ids are downsampled by hash to about ``max_examples`` if there are more. The lexicon
    is learned from their words and also includes ``known_terms``. So that the weights generalize
    to unseen text, they are fitted on a 25% holdout using a lexicon learned from the rest.

    Labels with a null id or any other value are ignored, and an id with both labels is toxic.
    Texts are deduplicated. With no examples, the model uses the known terms and prior weights.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    word_counts = materialize(_count_words_by_label(examples))
    is_train = ~F.col("set_aside")
    train_lexicon = _learn_lexicon(
        examples.filter(is_train), word_counts.filter(is_train), known_terms
    )
    weights = _fit_weights(examples.filter("set_aside"), train_lexicon)
    return ToxicityModel(_learn_lexicon(examples, word_counts, known_terms), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score from 0 to 1.

    The score depends only on the row's full text. Null or empty text has no terms and scores low.
    """
    return docs.withColumn("score", _toxicity_score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = CachedBroadcast(spark, model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_arrays(batches):
            yield pa.array(model_bc.value.scores(texts))

    return toxicity(text_or_empty())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1))) < max_examples
    )
    return (
        select_id_and_text(docs)
        .join(broadcast_if_small(valid_labels.filter(is_sampled)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("set_aside", F.xxhash64("text") % 4 == 0)
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples containing each word, per train/holdout split."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            encoded = normalize_words(words).dictionary_encode()
            n_distinct = len(encoded.dictionary)
            text_indices, codes = _distinct_pairs(
                words.owners(), encoded.indices.to_numpy()
            )
            is_holdout, is_toxic = (
                np.array(batch[name])[text_indices] for name in ("set_aside", "toxic")
            )
            counts = np.bincount(
                4 * codes + 2 * is_holdout + is_toxic, minlength=4 * n_distinct
            )
            clean_counts = counts[::2]
            toxic_counts = counts[1::2]
            nonzero_indices = np.flatnonzero(clean_counts + toxic_counts)
            yield pa.record_batch(
                {
                    "word": encoded.dictionary.take(nonzero_indices // 2).cast(
                        pa.string()
                    ),
                    "set_aside": nonzero_indices % 2 == 1,
                    "clean": clean_counts[nonzero_indices],
                    "toxic": toxic_counts[nonzero_indices],
                }
            )

    partial_counts = examples.mapInArrow(
        count_words, "word string, set_aside boolean, clean long, toxic long"
    )
    valid_counts = partial_counts.filter(
        F.octet_length("word").between(1, _MAX_TERM_BYTES)
    )
    return _sum_word_counts(valid_counts, "word", "set_aside")


def _sum_word_counts(word_counts: DataFrame, *keys: str) -> DataFrame:
    return word_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("clean", "toxic")]
    )


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, code) pairs and sort them by text index, then code."""
    pairs = np.sort(text_indices << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & (2**32 - 1)


def _learn_lexicon(
    examples: DataFrame, word_counts: DataFrame, known_terms: Sequence[str]
) -> Lexicon:
    """Learn the terms most predictive of toxicity and an allowlist of similar clean words.

    Any rare word in a toxic text correlates with the label, especially if the text has near
    duplicates, so each toxic example votes only for its top candidates. A term needs either several
    votes or enough distinct examples to be statistically significant. Examples that cast the same
    votes are not considered distinct.
    """
    counts = _sum_word_counts(word_counts, "word")
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = (
        counts.filter((toxic >= _MIN_SUPPORT) & (toxic >= _MIN_ODDS * clean))
        .select("word", (toxic / (clean + 1)).alias("odds"))
        .orderBy(F.desc("odds"), "word")
        .take(_MAX_CANDIDATES)
    )
    (toxic_rate,) = examples.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()
    vote_counts = _count_candidate_votes(
        examples.filter("toxic"), [word for word, _ in candidates]
    )
    selected = [
        candidates[rank]
        for rank, n_votes, n_distinct in vote_counts.collect()
        if n_votes >= _MIN_SUPPORT
        or toxic_rate ** min(n_distinct, candidates[rank].odds) <= _SIGNIFICANCE_LEVEL
    ]
    seed_terms = set(map(str.lower, known_terms))
    matcher = FuzzyLexicon(seed_terms | {word for word, _ in selected})
    weak_terms = (
        frozenset(word for word, odds in selected if odds <= _MIN_SUPPORT) - seed_terms
    )
    lexicon_bc = CachedBroadcast(examples.sparkSession, Lexicon(matcher))

    @F.arrow_udf("boolean")
    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        return pa.array(lexicon_bc.value.distances(words) > 0)

    false_positives = counts.filter((clean > toxic) & is_fuzzy_match("word"))
    allowlist = (
        false_positives.orderBy(F.desc(clean), "word")
        .limit(_MAX_ALLOWLIST_WORDS)
        .select("word")
    )
    return Lexicon(
        matcher, frozenset(word for (word,) in allowlist.collect()), weak_terms
    )


def _count_candidate_votes(examples: DataFrame, candidates: list[str]) -> DataFrame:
    """Per candidate ``rank``, count votes and the distinct vote sets of examples containing it."""
    candidates_bc = CachedBroadcast(
        examples.sparkSession, pa.array(candidates, pa.large_string())
    )

    def find_candidate_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            ranks = (
                pc.index_in(normalize_words(words), candidates_bc.value)
                .fill_null(-1)
                .to_numpy()
            )
            text_indices, ranks = _distinct_pairs(
                words.owners()[ranks >= 0], ranks[ranks >= 0]
            )
            rank_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(text_indices)), ranks
            )
            yield pa.record_batch({"ranks": rank_lists})

    top_ranks = F.slice("ranks", 1, _VOTES_PER_EXAMPLE).alias("ballot")
    return (
        examples.select("text")
        .mapInArrow(find_candidate_ranks, "ranks array<long>")
        .select(top_ranks, F.explode("ranks").alias("rank"))
        .groupBy("rank")
        .agg(
            F.count_if(F.array_contains("ballot", F.col("rank"))),
            F.count_distinct("ballot"),
        )
    )


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a logistic regression on the signals, with a unit-variance normal prior per weight."""
    lexicon_bc = CachedBroadcast(examples.sparkSession, lexicon)

    def extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signals = lexicon_bc.value.signals(batch["text"])
            yield pa.record_batch([batch["toxic"], *signals.T], ["toxic", *SIGNALS])

    schema = ", ".join(["toxic boolean", *(f"{name} double" for name in SIGNALS)])
    table = examples.mapInArrow(extract_signals, schema).toArrow()
    design = _design_matrix(
        np.column_stack([table[name].to_numpy() for name in SIGNALS])
    )
    labels = table["toxic"].to_numpy()
    weights = np.zeros(len(_PRIOR_WEIGHTS))
    for _ in range(100):
        scores = _sigmoid(design @ weights)
        hessian = (design.T * scores * (1 - scores)) @ design + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - scores) + _PRIOR_WEIGHTS - weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _design_matrix(signals: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(signals)), np.log1p(signals)])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
