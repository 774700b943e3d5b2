"""Text quality statistics for any space-delimited language, transformed to be closer to normally distributed."""

import string
from itertools import islice
from operator import eq

import numpy as np

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "symbol_words",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
)

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_SENTENCE_PUNCTUATION))
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)

# Smooth every ratio with these plain-text pseudocounts, so one unusual word does not make a short text an outlier.
_PLAIN_WORDS, _PLAIN_BYTES = 5, 30


def text_statistics(content: bytes) -> np.ndarray:
    """Compute the statistics of a full UTF-8 text in :data:`STATISTIC_NAMES` order. Values are always finite.

    Sizes are log-transformed. Byte and word ratios use the arcsine square root transform, which stabilizes
    their variance.
    """
    words = content.split()
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    byte_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(content, np.uint8), minlength=256
    )
    word_counts = np.array(
        [
            n_words
            - len(content.translate(None, _SYMBOLS + _SENTENCE_PUNCTUATION).split()),
            np.count_nonzero((lengths > 1) & (lengths <= 3)) + _PLAIN_WORDS / 3,
            sum(map(eq, words, islice(words, 1, None))),
            n_words - len(set(words)),
            max(n_words - 2, 0)
            - len(set(zip(words, islice(words, 1, None), islice(words, 2, None)))),
        ]
    )
    sizes = [
        n_words + _PLAIN_WORDS,
        (len(content) + _PLAIN_BYTES) / (n_words + _PLAIN_WORDS),
    ]
    ratios = np.concatenate(
        (
            byte_counts / (len(content) + _PLAIN_BYTES),
            word_counts / (n_words + _PLAIN_WORDS),
        )
    )
    return np.concatenate((np.log(sizes), np.arcsin(np.sqrt(ratios))))
