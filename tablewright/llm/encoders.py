"""Whole-text and per-word encoders for Spark tasks. Both return concatenated token ids and per-text offsets."""

import os
from collections.abc import Callable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.arrays import binary_array, byte_view, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_WORD_BATCH_SIZE = 2048

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes them with the preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

# Trailing punctuation to split off words, which greatly reduces the number of distinct words.
_PUNCTUATION = '!"#$%&)*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

_PROBE_TEXT = "One  two,\nthree's\t4 . fünf., " + " ".join(
    f"six{mark}seven{mark}" for mark in _PUNCTUATION
)

_IdsAndLengths = tuple[np.ndarray, list[int]]


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding. Parallelism is left to Spark."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for ``texts``, which must not contain nulls."""
        ids, lengths = self._through_tokenizer(texts.to_pylist())
        return ids, lengths_to_offsets(lengths)

    def _through_tokenizer(self, texts: list[str]) -> _IdsAndLengths:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), list(map(len, ids))


class WordEncoder(TextEncoder):
    """Encodes word by word and caches the first words seen, which tend to include the most frequent ones."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forms = self._letter_forms()

    def is_faithful(self) -> bool:
        """Check whether per-word and whole-text encoding produce the same token ids on a probe input."""
        probe = pa.array([_PROBE_TEXT, *self._added_tokens])
        return np.array_equal(self.encode(probe)[0], super().encode(probe)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words(texts)
        dict_encoded = (
            pa.chunked_array([self._known, words.flatten()])
            .dictionary_encode()
            .chunks[-1]
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, self._spell(dict_encoded.dictionary[len(self._known) :])]
        )
        self._known, self._known_ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            token_ids[:_WORD_CACHE_SIZE],
        )
        data, offsets = byte_view(token_ids.take(dict_encoded.indices))
        return (
            data.view(TOKEN_DTYPE),
            offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
            // TOKEN_DTYPE.itemsize,
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. As a fast path, alphabetic words are normalized with a lookup table."""
        is_alpha = pc.and_(
            pc.equal(pc.utf8_ltrim(words, "".join(self._forms)), ""),
            pc.not_equal(words, ""),
        )
        alpha, others = (
            words.filter(mask).to_numpy(False).tolist()
            for mask in (is_alpha, pc.invert(is_alpha))
        )
        normalized = (
            "\0".join(alpha)
            .translate(str.maketrans(self._forms))
            .split("\0")[: len(alpha)]
        )
        chunks = _encode_in_batches(
            self._through_tokenizer, others
        ) + _encode_in_batches(self._through_model, normalized)
        return (
            pa.chunked_array(chunks, pa.binary())
            .combine_chunks()
            .take(pc.sort_indices(pc.sort_indices(is_alpha)))
        )

    def _through_model(self, normalized_words: list[str]) -> _IdsAndLengths:
        tokens = list(map(self._tokenizer.model.tokenize, normalized_words))
        return np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), TOKEN_DTYPE
        ), list(map(len, tokens))

    def _letter_forms(self) -> dict[str, str]:
        """Map each letter to its normalized, pre-tokenized form, omitting letters that split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(map(str.isalpha, self._added_tokens)):
            return {}
        normalize = str if normalizer is None else normalizer.normalize_str
        splits_by_letter = {
            letter: pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
            for letter in _LETTERS
        }
        return {
            letter: splits[0][0][1:-1]
            for letter, splits in splits_by_letter.items()
            if len(splits) == 1
        }


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on whitespace and before punctuation that follows an ASCII letter."""
    data, offsets = byte_view(texts)
    splits = 1 + np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    splits = splits[(data[splits - 1] | 0x20) - np.uint8(ord("a")) < 26]
    spaced = binary_array(
        np.insert(data, splits, ord(" ")),
        np.diff(offsets + np.searchsorted(splits, offsets)),
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))


def _encode_in_batches(
    encode: Callable[[list[str]], _IdsAndLengths], words: list[str]
) -> list[pa.Array]:
    starts = range(0, len(words), _WORD_BATCH_SIZE)
    return [
        binary_array(*encode(words[start : start + _WORD_BATCH_SIZE]))
        for start in starts
    ]
