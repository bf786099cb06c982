"""Helpers for building small test corpora."""

import random
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterwise.llm.subwords import END_ID, resolve_tokenizer_path
from meterwise.session import create_small_dataframe

# Null, empty and blank texts, a duplicate row, a null id and characters of every UTF-8 length.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t \n"),
    (9004, "twice the same row, word for word"),
    (9004, "twice the same row, word for word"),
    (None, "a row that has no id"),
    (-9005, "Ünïcödé İ ΟΔΟΣ 漢字 😀 no break wide \x00 nul"),
]

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "hash",
        "row_hash",
        "source",
        "rank",
        "target",
        "range",
        "run",
        "kept",
    ),
    *(
        "lines",
        "removed",
        "line",
        "rules",
        "fingerprint",
        "toxic",
        "ids",
        "part",
        "a.b",
        "c d",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding each conflicting column with its name as value."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    ).coalesce(3)


def preserves_input_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_vocabulary(rng: random.Random, size: int) -> list[str]:
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    words = {
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(2 * size)
    }
    return rng.sample(sorted(words), size)


def generate_text(rng: random.Random, words: list[str], length: int) -> str:
    """Generate a text of ``length`` words sampled from a Zipf distribution."""
    return " ".join(
        rng.choices(words, [1 / (2 + rank) for rank in range(len(words))], k=length)
    )


def apply_random_edits(
    rng: random.Random, text: str, words: list[str], n_edits: int
) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions to the text."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
    return " ".join(tokens)


@cache
def library_encoder(name: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the whole text directly to ``tokenizers``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
