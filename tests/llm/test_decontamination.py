import math
import random
import re
from collections import Counter

import pytest

from meterwise.llm.decontamination import drop_contaminated, find_contamination
from meterwise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    preserves_input_columns,
    generate_text,
    make_vocabulary,
)


def benchmark(spark, items: list[tuple]):
    return create_small_dataframe(spark, items, "item_id long, text string").coalesce(2)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], shingle: int, containment: float
) -> tuple:
    words = tokenize(text)
    spans = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        window_size = min(10, len(item))
        shingle_size = min(shingle, window_size)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(words) - window_size + 1):
                matches = [
                    a == b
                    for a, b in zip(
                        item[item_start:], words[doc_start : doc_start + window_size]
                    )
                ]
                n_shared = sum(
                    all(matches[offset : offset + shingle_size]) for offset in offsets
                )
                if n_shared >= math.ceil(containment * len(offsets)):
                    spans.add((doc_start, doc_start + window_size))
                    matched_ids |= {str(item_id)} - {"None"}
    n_hit = len({pos for span in spans for pos in range(*span)})
    return len(words), tuple(sorted(spans)), n_hit, tuple(sorted(matched_ids))


@pytest.mark.parametrize("shingle, containment", [(5, 1.0), (2, 0.75)])
def test_find_contamination_matches_brute_force(spark, shingle, containment):
    rng = random.Random(4)
    words = make_vocabulary(rng, 200)
    items = list(
        enumerate(
            (generate_text(rng, words, n) for n in (2, 4, 7, 10, 11, 16)), start=7
        )
    )
    items += [
        (2, items[-1][1].upper()),
        (None, "has no ID"),
        (3, None),
        (4, "?!"),
        items[3],
    ]

    def make_passage() -> str:
        tokens = rng.choice(items[:6])[1].split()
        text = " ".join(tokens[rng.randint(0, 1) :])
        text = apply_random_edits(rng, text, words, rng.randint(0, 1))
        return text.replace(" ", rng.choice(" ,\n_"))

    def make_filler() -> str:
        return generate_text(rng, words, rng.randint(0, 6))

    rows = [
        (n, f"{make_filler()} {make_passage()} {make_filler()} {make_passage()}")
        for n in range(80)
    ]
    item_words = items[3][1].split()
    rows += [
        (100, " ".join(item_words[:5])),
        (101, " ".join(item_words[5:])),
        *EDGE_CASE_ROWS,
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), 10, shingle, containment
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.spans)),
            row.n_hit,
            tuple(row.item_ids),
        )
        for row in result
    ) == Counter(
        (n, *brute_force_contamination(text, items, shingle, containment))
        for n, text in rows
    )
    assert 20 < sum(row.n_hit > 0 for row in result) < 80


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [
        (1, "filler " * 700_000 + item),
        (1, "same id, clean"),
        (None, item),
        (2, item[:-1]),
    ]
    clean_rows = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, item)])
    ).collect()
    assert sorted(row.text for row in clean_rows) == [item[:-1], "same id, clean"]
    assert preserves_input_columns(clean_rows)


@pytest.mark.parametrize("rows, items", [([], [(1, "an item")]), (EDGE_CASE_ROWS, [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert [row.n_hit for row in result] == [0] * len(rows)
