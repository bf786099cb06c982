"""Detect abusive terms in texts and extract signals from the context of each match."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterwise.llm.batches import to_python_list
from meterwise.llm.fuzzy_lexicon import FuzzyLexicon
from meterwise.llm.words import PUNCTUATION, Words, make_translation_table

# Signals computed per text. Quoted terms count only toward ``quoted``.
SIGNALS = ("exact", "misspelled", "quoted", "aimed", "clustered", "per_hundred_words")

_CONTEXT_WORDS = 8
_CUE_WORDS = 3
# Cue words indicating that a term is only being mentioned, or is directed at someone.
_MENTION_CUES = frozenset(
    b"word words term slur insult called said says wrote quote quoted".split()
)
_SECOND_PERSON_WORDS = frozenset(
    b"you your yourself u du dich tu toi vous eres usted".split()
)

# Symbols substituted for letters, as in st*pid, are treated as part of the word.
_OBFUSCATION_CHARS = "*@$"
_WORD_TABLE = make_translation_table(
    PUNCTUATION.translate(None, _OBFUSCATION_CHARS.encode())
)
_OPEN_QUOTE = re.compile(rb'(?:^|[\s(:])"(?:[^"\s][^"]*)?\Z')
_CLOSE_QUOTE = re.compile(rb'(?:[^"]*[^"\s])?"')


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, normalizing double quotation marks to ASCII."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    cleaned = pc.replace_substring_regex(
        cleaned, r"[\x{80}-\x{BF}\x{2000}-\x{206F}]", " "
    )
    return Words(cleaned, _WORD_TABLE)


def normalize_words(words: Words) -> pa.Array:
    """Return the words as strings, stripped of leading and trailing obfuscation characters."""
    return pc.ascii_trim(words.values().view(pa.large_string()), _OBFUSCATION_CHARS)


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of abusive terms, with an allowlist (``innocent``) of known false positives.

    ``tentative`` terms have little supporting evidence, so they require an exact match.
    """

    matcher: FuzzyLexicon
    innocent: frozenset[str] = frozenset()
    tentative: frozenset[str] = frozenset()

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to its matching abusive term, or -1 if none matches."""
        word_list = to_python_list(words)
        distances = np.full(len(word_list), -1, np.int8)
        for i, match in enumerate(map(self.matcher.match, word_list)):
            if match and word_list[i] not in self.innocent:
                distance, term = match
                distances[i] = -1 if distance and term in self.tentative else distance
        return distances

    def signals(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row of ``SIGNALS`` per text."""
        words = split_words(texts)
        encoded = normalize_words(words).dictionary_encode()
        distances = self.distances(encoded.dictionary)[encoded.indices.to_numpy()]
        hits = np.flatnonzero(distances >= 0)
        counts = np.zeros((len(texts), len(SIGNALS)))
        for hit, text_idx in zip(
            hits, np.searchsorted(words.offsets, hits, side="right") - 1
        ):
            counts[text_idx, :-1] += _compute_hit_signals(
                words, distances, text_idx, hit
            )
        counts[:, -1] = 100 * counts[:, :2].sum(axis=1) / np.maximum(words.counts, 100)
        return counts


def _compute_hit_signals(
    words: Words, distances: np.ndarray, text_idx: int, hit: int
) -> tuple[bool, ...]:
    """Compute the signals for one matched term from its context window within the same text."""
    start = max(hit - _CONTEXT_WORDS, words.offsets[text_idx])
    end = min(hit + _CONTEXT_WORDS + 1, words.offsets[text_idx + 1])
    left = (
        words.ends[start - 1]
        if start > words.offsets[text_idx]
        else words.text_starts[text_idx]
    )
    right = (
        words.starts[end]
        if end < words.offsets[text_idx + 1]
        else words.text_starts[text_idx + 1]
    )
    before = slice(left, words.starts[hit])
    after = slice(words.ends[hit], right)
    preceding = words.content[before].split()[-_CUE_WORDS:]
    is_targeted = not _SECOND_PERSON_WORDS.isdisjoint(
        preceding + words.content[after].split()[:_CUE_WORDS]
    )

    open_quote = _OPEN_QUOTE.search(words.original[before])
    in_quotes = open_quote and _CLOSE_QUOTE.match(words.original[after])
    if in_quotes or not (is_targeted or _MENTION_CUES.isdisjoint(preceding)):
        return False, False, True, False, False
    is_clustered = np.count_nonzero(distances[start:end] >= 0) > 1
    return distances[hit] == 0, distances[hit] > 0, False, is_targeted, is_clustered
