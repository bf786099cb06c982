"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterwise.llm.batches import (
    to_binary_array,
    concat_aranges,
    get_bytes_and_offsets,
    sizes_to_offsets,
    to_python_list,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A to Z and maps ``separators`` to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
WHITESPACE_SPLIT_TABLE = make_translation_table(b"\t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = make_translation_table(PUNCTUATION)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``content[starts[w]:ends[w]]``, and text ``t`` spans the word indices
    ``offsets[t]:offsets[t + 1]``. ``original`` is ``content`` before byte translation.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        parts = to_python_list(texts.cast(pa.large_binary()))
        self.original = b" ".join([b"", *parts, b" " * 8])
        self.content = self.original.translate(translation_table)
        self._in_word = np.frombuffer(self.content, np.uint8) != _SPACE
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = 1 + sizes_to_offsets([len(part) + 1 for part in parts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        word_bytes = np.frombuffer(self.content, np.uint8)[self._in_word]
        return to_binary_array(word_bytes, sizes_to_offsets(self.ends - self.starts))

    def between(self, start: int, end: int) -> bytes:
        """Join the words from ``start`` to ``end`` (exclusive) with single spaces."""
        return b" ".join(self.content[self.starts[start] : self.ends[end - 1]].split())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_spans(self.content, self.starts, self.ends)


class WordTable:
    """A hash table that maps distinct byte strings to ids, with vectorized lookup.

    Each word hashes to a single slot, and lookups compare the full word. Words that collide with
    an occupied slot are not inserted, so callers need a fallback for lookup misses.
    """

    def __init__(self, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(2**slot_bits, np.int32)
        self._words = pa.array([b""], pa.large_binary())

    def __len__(self) -> int:
        return len(self._words) - 1

    def numbers(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's id (1-based, in insertion order), or 0 if it is not in the table."""
        word_ids = self._slots.take((hashes >> self._shift).view(np.int64))
        return word_ids * np.asarray(pc.equal(self._words.take(word_ids), words))

    def enter(self, words: pa.Array) -> np.ndarray:
        """Insert distinct words in order and return the input indices of those inserted."""
        slots = (hash_values(words) >> self._shift).view(np.int64)
        first_indices = np.sort(np.unique(slots, return_index=True)[1])
        inserted_indices = first_indices[self._slots[slots[first_indices]] == 0]
        self._slots[slots[inserted_indices]] = len(self._words) + np.arange(
            len(inserted_indices)
        )
        self._words = pa.concat_arrays([self._words, words.take(inserted_indices)])
        return inserted_indices


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary array with :func:`hash_spans`."""
    content, offsets = get_bytes_and_offsets(values)
    return hash_spans(content.tobytes() + bytes(8), offsets[:-1], offsets[1:])


def hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span to 64 bits in 8-byte chunks. Requires 8 padding bytes after the last span."""
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def read_chunks(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(
            limits - offsets, mode="clip"
        )

    hashes = _mix_bits(read_chunks(starts, ends))
    long_spans = np.flatnonzero(ends - starts > 8)
    starts = starts[long_spans]
    ends = ends[long_spans]
    n_tail_chunks = (ends - starts - 1) >> 3
    chunk_indices = concat_aranges(n_tail_chunks) + 1
    tail_chunks = read_chunks(
        np.repeat(starts, n_tail_chunks) + 8 * chunk_indices,
        np.repeat(ends, n_tail_chunks),
    )
    tail_chunks = _mix_bits(tail_chunks + chunk_indices.astype(np.uint64) * _GAMMA)
    hashes[long_spans] += np.diff(
        tail_chunks.cumsum()[n_tail_chunks.cumsum() - 1], prepend=np.uint64(0)
    )
    return hashes


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` words, including those that cross text boundaries."""
    n_shingles = max(0, len(word_hashes) - size + 1)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, size):
        hashes *= _GAMMA
        hashes += word_hashes[offset : offset + n_shingles]
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ (values >> np.uint64(31))
