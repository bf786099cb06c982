"""BM25 retrieval within one shard, using corpus-wide term statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterwise.llm.batches import (
    concat_aranges,
    sizes_to_offsets,
    slice_batches,
    sum_partition_vectors,
)
from meterwise.llm.words import PUNCTUATION_SPLIT_TABLE, Words

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Each posting is packed into one sort key: the term hash's high bits, then the document index.
_DOC_BITS = 24
# Document frequencies are bucketed by hash prefix, so the table size is the same for any corpus.
_SLOT_BITS = 20
_N_SLOTS = 2**_SLOT_BITS
# A posting list is dense if it covers more than 1 / _DENSE_RATIO of the shard's documents.
_DENSE_RATIO = 32


def term_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide document frequencies, document count and average document length."""

    frequencies: np.ndarray
    n_docs: int
    mean_words: float

    @classmethod
    def of(cls, docs: DataFrame) -> "TermStatistics":
        """Compute statistics over all texts. Two extra slots hold the document and word counts."""
        counts = sum_partition_vectors(
            docs.select("text"), _count_terms, _N_SLOTS + 2
        ).astype(np.int64)
        n_docs, n_words = counts[_N_SLOTS:].tolist()
        return cls(
            np.minimum(counts[:_N_SLOTS], n_docs),
            n_docs,
            max(n_words, 1) / max(n_docs, 1),
        )

    def idf(self, slots: np.ndarray | slice) -> np.ndarray:
        doc_freqs = self.frequencies[slots]
        return np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class ShardIndex:
    """An inverted index over the texts of one shard, in which each text is also a query."""

    def __init__(self, texts: pa.Array, statistics: TermStatistics):
        words = Words(texts, PUNCTUATION_SPLIT_TABLE)
        n_docs = len(texts)
        terms, self._list_sizes, self._docs, term_freqs = _build_postings(words)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        term_ids = np.repeat(np.arange(len(terms)), self._list_sizes)
        length_norm = _K1 * (1 - _B + _B * words.counts / statistics.mean_words)
        saturated_tf = term_freqs * (_K1 + 1) / (term_freqs + length_norm[self._docs])
        self._weights = statistics.idf(term_slots(terms))[term_ids] * saturated_tf

        doc_order = np.argsort(
            self._docs.astype(np.min_scalar_type(n_docs)), kind="stable"
        )
        self._lists_by_doc = term_ids[doc_order]
        self._doc_offsets = sizes_to_offsets(np.bincount(self._docs, minlength=n_docs))

        # Also store long posting lists as dense rows, which are much faster to sum.
        self._is_long = self._list_sizes * _DENSE_RATIO > n_docs
        self._row_of_list = np.cumsum(self._is_long) - 1
        self._rows = np.zeros((self._is_long.sum(), n_docs), np.float32)
        dense = np.flatnonzero(self._is_long[term_ids])
        self._rows[self._row_of_list[term_ids[dense]], self._docs[dense]] = (
            self._weights[dense]
        )

    def scores(self, query_idx: int) -> np.ndarray:
        """Score every text against the distinct terms of the text at ``query_idx``."""
        terms = self._lists_by_doc[
            self._doc_offsets[query_idx] : self._doc_offsets[query_idx + 1]
        ]
        dense_terms = terms[self._is_long[terms]]
        sparse_terms = terms[~self._is_long[terms]]
        scores = self._rows[self._row_of_list[dense_terms]].sum(axis=0)
        sizes = self._list_sizes[sparse_terms]
        postings = np.repeat(self._list_starts[sparse_terms], sizes) + concat_aranges(
            sizes
        )
        return scores + np.bincount(
            self._docs[postings], self._weights[postings], len(scores)
        )


def _build_postings(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct terms, posting list sizes, and each posting's document and term frequency."""
    doc_mask = np.uint64(2**_DOC_BITS - 1)
    keys, term_freqs = _run_length_encode(
        np.sort(words.hashes() & ~doc_mask | words.owners().view(np.uint64))
    )
    return (
        *_run_length_encode(keys & ~doc_mask),
        (keys & doc_mask).view(np.int64),
        term_freqs,
    )


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches):
        words = Words(batch["text"], PUNCTUATION_SPLIT_TABLE)
        terms, doc_freqs, _, _ = _build_postings(words)
        counts = np.bincount(term_slots(terms), doc_freqs, _N_SLOTS + 2)
        counts[_N_SLOTS:] = len(batch), len(words.starts)
        yield counts
