import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm import attention
from meterwise.llm.attention import Architecture, AttentionModel
from meterwise.llm.lm_scoring import score_language
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, make_vocabulary

N_IDS = 30


@pytest.fixture
def model() -> AttentionModel:
    architecture = Architecture(
        width=4, window=6, stride=4, n_classes=5, n_embeddings=20
    )
    model = AttentionModel(np.arange(N_IDS), 2, architecture, seed=0)
    model.weights = (
        np.random.default_rng(1).normal(0, 0.5, len(model.weights)).astype(np.float32)
    )
    return model


def score_documents(model: AttentionModel, *docs: list[int]) -> np.ndarray:
    return model.log10_probabilities(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )


@pytest.mark.parametrize("length", [1, 3, 4, 9])
def test_next_token_probabilities_sum_to_one_and_scores_are_causal(model, length):
    prefix = list(range(5, 5 + length))
    continuation_scores = score_documents(
        model, *[[*prefix, next_id] for next_id in range(N_IDS)]
    )
    assert (
        10 ** (continuation_scores - score_documents(model, prefix))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_windows_overlap_and_target_each_token_once(model):
    ids = np.arange(10, 24)
    windows = model.windows(ids, np.array([0, 9, 10, 14]))
    assert windows.ids[:, -4:][windows.is_real].tolist() == ids.tolist()
    assert windows.ids[:2].tolist() == [
        [2, 2, 2, 10, 11, 12, 13],
        [11, 12, 13, 14, 15, 16, 17],
    ]
    assert windows.owners.tolist() == [0, 0, 0, 1, 2]


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(attention, "_exp", np.exp)
    windows = model.windows(
        np.random.default_rng(2).integers(0, N_IDS, 23), np.array([0, 9, 23])
    )
    weights = model.weights.astype(np.float64)

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        model.weights = perturbed_weights
        return -(model.token_logs(windows.ids) * windows.is_real).mean()

    numerical_gradient = [
        (compute_loss(weights + d) - compute_loss(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(len(weights))
    ]
    assert model.gradient(weights, windows.ids, windows.is_real) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_attention_learns_to_copy_token_from_three_positions_back():
    triples = np.random.default_rng(3).integers(3, 7, (9000, 3))
    ids = np.tile(triples, 40).ravel()
    offsets = np.arange(9001) * 120
    model = AttentionModel(np.bincount(ids), 2, Architecture(), seed=0)
    model.weights = model.trained(
        model.weights, model.windows(ids, offsets[:8001]), 0.03, 0
    )
    held_out_scores = model.log10_probabilities(ids[offsets[8000] :], offsets[:1001])
    assert held_out_scores.mean() / 120 > -math.log10(4) / 4


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def test_corpus_scores_are_valid_and_reproducible(spark, encoder):
    rng = random.Random(11)
    words = make_vocabulary(rng, 300)
    rows = [
        (n, generate_text(rng, words, rng.randint(1, 400)).title()) for n in range(250)
    ]
    rows += [*EDGE_CASE_ROWS, (9100, generate_text(rng, words, 30_000))]
    natural_text = generate_text(rng, words, 300)
    held_out_rows = [
        (-1, natural_text),
        (-2, "".join(rng.sample(natural_text, len(natural_text)))),
    ]

    def collect_scores(docs) -> list:
        options = {"shard_words": 30_000, "max_common_words": 50}
        return score_language(docs, encoder, F.col("doc_id") < 0, **options).collect()

    result = collect_scores(documents(spark, rows + held_out_rows))
    counts = Counter(
        token for n, text in rows if (n or 0) >= 0 for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = dict(rows + held_out_rows)
    assert Counter(row.doc_id for row in result) == Counter(
        n for n, _ in rows + held_out_rows
    )
    for row in result:
        token_counts = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            (row.doc_id or 0) < 0,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert -math.inf < row.score < 0
    score_per_subword = {row.doc_id: row.score / row.n_subwords for row in result}
    assert score_per_subword[-1] > score_per_subword[-2] + 1

    # The model must not depend on held-out texts, row order or partitioning.
    repartitioned_result = collect_scores(
        documents(spark, rows[::-1] + held_out_rows[:1]).repartition(4)
    )
    for row in repartitioned_result:
        assert row.score / row.n_subwords == pytest.approx(
            score_per_subword[row.doc_id]
        )


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_empty_training_set_gives_uniform_scores(spark, encoder, rows):
    result = score_language(documents(spark, rows), encoder, F.lit(True)).collect()
    assert [(row.n_known, row.train_tokens) for row in result] == [(0, 0)] * len(rows)
    for row in result:
        assert row.score == pytest.approx(
            -row.n_subwords * math.log10(encoder.n_ids), rel=0.01
        )
