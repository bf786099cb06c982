"""Tests for toxicity scoring. All insults and their misspellings are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterwise.llm.abuse_signals import Lexicon
from meterwise.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from meterwise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from meterwise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_input_columns,
    generate_text,
    make_vocabulary,
)

INSULTS = ["glorxhead", "wumpchj", "quöxwych", "jyxxhound"]
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10)),
    st.lists(st.text("abéx", max_size=11)),
)
def test_fuzzy_lexicon_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "x" for term in terms)]:
        distances = [(edit_distance(word, term), term) for term in terms]
        matches = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(matches, default=None)


def test_tentative_terms_require_exact_match():
    lexicon = Lexicon(FuzzyLexicon(INSULTS), tentative=frozenset({"wumpchj"}))
    assert lexicon.distances(pa.array(["wumpchj", "wumpch", "glorxhed"])).tolist() == [
        0,
        -1,
        1,
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Every sixth document contains insults; otherwise, every seventh has a benign near match."""
    rng = random.Random(10)
    vocabulary = make_vocabulary(rng, 1500)

    def make_text(doc_id: int) -> str:
        extra_words = (
            rng.sample(INSULTS, 2)
            if doc_id % 6 == 0
            else ["wumpcha"] * (doc_id % 7 == 0)
        )
        tokens = [
            *generate_text(rng, vocabulary, rng.randint(5, 90)).split(),
            *extra_words,
        ]
        return " ".join(rng.sample(tokens, len(tokens))).capitalize() + "."

    return [(doc_id, make_text(doc_id)) for doc_id in range(900)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 6 == 0)) for n in range(600)]
    labels += [(None, 1), (601, None), (0, 1), (9001, 0)]
    docs_df = documents(spark, corpus + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA), max_examples=500
    )


def test_fitted_model_classifies_unseen_documents(spark, corpus, model):
    assert model.lexicon.matcher.terms == sorted(INSULTS)
    assert model.lexicon.innocent == {"wumpcha"}
    docs_df = documents(spark, corpus[600:] + EDGE_CASE_ROWS).withColumn(
        "score", F.lit("replaced")
    )
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == 300 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == list(
        range(600, 900, 6)
    )


def test_detects_misspelled_insults_at_end_of_long_text(spark, model):
    rows = [
        (1, "fine " * 3000 + "gl0rxhead, w*mpchj JYXHOUNDD"),
        (2, "fine " * 900_000),
        (3, None),
    ]
    non_toxic = drop_toxic(documents(spark, rows), model).collect()
    assert sorted(row.doc_id for row in non_toxic) == [2, 3]
    assert preserves_input_columns(non_toxic)


@pytest.mark.parametrize(
    "text, is_abuse",
    [
        ("You glorxhead!", True),
        ("***WUMPCHJ$$$", True),
        ("what a wumpchj, a real glorxhead", True),
        ('He typed "you glorxhead, you wumpchj" and was banned.', False),
        ("She asked what “glorxhead” means.", False),
        ("The word glorxhead is not allowed here.", False),
        ('"Hello" you glorxhead, "goodbye"', True),
    ],
)
def test_distinguishes_quotation_from_abuse(model, text, is_abuse):
    assert (
        model.scores(pa.array(['an open "quote', text, 'closed" here']))[1] >= 0.5
    ) == is_abuse


def test_falls_back_to_known_terms_without_training_data(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df,
        create_small_dataframe(spark, [], LABEL_SCHEMA),
        known_terms=["Glorxhead"],
    )
    assert (
        model.scores(pa.array(["a glorxhead", "a friend", ""])) >= 0.5
    ).tolist() == [1, 0, 0]
    assert score_toxicity(empty_df, model).collect() == []
