"""Subword encoding from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterwise.llm.batches import to_binary_array, get_bytes_and_offsets, to_python_list
from meterwise.llm.words import WordTable, hash_values

END_ID = 2

_CACHE_SLOT_BITS = 23
_MAX_CACHED_PIECES = 1_500_000
_MAX_CACHED_PIECE_BYTES = 32
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "Two  words, don't\n\n stop... Café  ß. 3.14 (a),b\tend. \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class SubwordEncoder:
    """Encode text to the same token ids as the underlying tokenizer, followed by ``end_id``.

    Tokenizers with standard pre-tokenization never merge across word boundaries, so texts are split
    there and only pieces missing from a bounded cache are tokenized. Plain words skip
    pre-tokenization and go directly to the model. This is several times faster than encoding whole
    texts, which is the fallback if the two methods disagree on a probe text. Special token strings
    in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_path: str, end_id: int = END_ID):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")

    def __getstate__(self) -> dict:
        attributes = ("_definition", "end_id", "n_ids", "dtype")
        return {name: getattr(self, name) for name in attributes}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, offsets = (
            self._by_words(texts) if self._splits_words else self._whole(texts)
        )
        offsets = offsets // self.dtype.itemsize
        ids = np.insert(ids.view(self.dtype), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_PieceCache":
        return _PieceCache()

    @cached_property
    def _splits_words(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_words(probe)[0], self._whole(probe)[0])

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map plain letters and a leading space to their normalized, pre-tokenized forms."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            parts = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            return "".join(part for part, _ in parts)

        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        space = preprocess(" a").removesuffix(preprocess("a"))
        return {ord(letter): preprocess(letter) for letter in letters} | {
            ord(" "): space
        }

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = map(self._text_ids, to_python_list(texts.cast(pa.large_string())))
        return get_bytes_and_offsets(pa.array(encoded, pa.large_binary()))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_end_mask(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._cache.ids_of(
            to_binary_array(content, boundaries), self._piece_ids
        )
        ids, piece_offsets = get_bytes_and_offsets(encoded)
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        typecode = self.dtype.char
        encoded = [
            (
                array(
                    typecode,
                    [token.id for token in tokenize(piece.translate(char_map))],
                ).tobytes()
                if _PLAIN_WORD.fullmatch(piece)
                else self._text_ids(piece)
            )
            for piece in to_python_list(pieces.cast(pa.large_string()))
        ]
        return pa.array(encoded, pa.large_binary())

    def _text_ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()


class _PieceCache:
    """A bounded cache of token ids for short text pieces, cleared when full."""

    def __init__(self):
        self._clear()

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each piece's token ids, passing only deduplicated cache misses to ``encode``."""
        if len(self._table) > _MAX_CACHED_PIECES:
            self._clear()
        indices = self._table.numbers(pieces, hash_values(pieces))
        misses = np.flatnonzero(indices == 0)
        new_pieces = pieces.take(misses).dictionary_encode()
        cacheable = np.flatnonzero(
            np.asarray(pc.binary_length(new_pieces.dictionary))
            <= _MAX_CACHED_PIECE_BYTES
        )
        is_cached = np.zeros(len(new_pieces.dictionary), bool)
        is_cached[
            cacheable[self._table.enter(new_pieces.dictionary.take(cacheable))]
        ] = True

        # Sort uncached pieces last so they can be sliced off the stored ids.
        order = np.argsort(~is_cached, kind="stable")
        indices[misses] = (
            len(self._ids) + np.argsort(order)[new_pieces.indices.to_numpy()]
        )
        ids = pa.concat_arrays([self._ids, encode(new_pieces.dictionary.take(order))])
        self._ids = ids[: 1 + len(self._table)]
        return ids.take(indices)

    def _clear(self) -> None:
        self._table, self._ids = WordTable(_CACHE_SLOT_BITS), pa.array(
            [b""], pa.large_binary()
        )


def _word_end_mask(content: np.ndarray) -> np.ndarray:
    """Mark word ends: a space or newline after non-whitespace, or "." or "," after a letter."""
    prev2 = content[:-2]
    prev = content[1:-1]
    current = content[2:]
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    maybe_unicode_space = np.logical_or.reduce(
        [prev2 == byte for byte in b"\x80\x81\x9a\xa0\xc2"]
    )
    after_non_space = (prev > ord(" ")) & ((prev < 0x80) | ~maybe_unicode_space)
    after_letter = (prev | 0x20) - ord("a") < 26
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_word_end = np.zeros(len(content) + 1, bool)
    is_word_end[2:-1] = is_whitespace & after_non_space | is_punctuation & after_letter
    return is_word_end
