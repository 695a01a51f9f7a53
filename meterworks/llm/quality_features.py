"""Features that measure how much a text deviates from natural prose. Each is in [0, 1] and needs no word list."""

import string

import numpy as np
import pyarrow as pa

from meterworks.llm.arrays import hash_runs, parent_indices
from meterworks.llm.words import VERBATIM_TABLE, Words, split_words

FEATURES = (
    "symbol_bytes",
    "punctuation_bytes",
    "digit_bytes",
    "capital_bytes",
    "words_starting_with_symbol",
    "words_ending_with_symbol",
    "words_ending_with_punctuation",
    "short_words",
    "long_words",
    "words_said_twice_in_a_row",
    "repeated_words",
    "repeated_phrases",
    "brevity",
)

_PUNCTUATION = ".,;:'\"()-"
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 3
_OTHER, _SYMBOL, _MARK, _DIGIT, _CAPITAL = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _MARK
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL


def measure_texts(texts: pa.LargeBinaryArray) -> pa.StructArray:
    """Compute ``FEATURES`` over each full text. Texts without words yield null."""
    words = split_words(texts, VERBATIM_TABLE)
    classes = _BYTE_CLASSES[words.data]
    byte_offsets = words.starts[words.bounds]
    first_class = classes[words.starts[:-1]]
    last_class = classes[words.starts[1:] - 2]
    lengths = np.diff(words.starts) - 1
    hashes = words.hashes()
    bigram_starts, bigram_offsets = words.windows(2)
    columns = [
        *(
            _flagged_fraction(classes == byte_class, byte_offsets)
            for byte_class in (_SYMBOL, _MARK, _DIGIT, _CAPITAL)
        ),
        _flagged_fraction(first_class == _SYMBOL, words.bounds),
        _flagged_fraction(last_class == _SYMBOL, words.bounds),
        _flagged_fraction(last_class == _MARK, words.bounds),
        _flagged_fraction(
            (lengths <= _SHORT_WORD_BYTES) & (first_class != _SYMBOL), words.bounds
        ),
        _flagged_fraction(lengths >= _LONG_WORD_BYTES, words.bounds),
        _flagged_fraction(
            hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_offsets
        ),
        _repeated_ngram_fraction(words, hashes, 1),
        _repeated_ngram_fraction(words, hashes, _PHRASE_WORDS),
        1 / np.sqrt(np.maximum(words.counts, 1)),
    ]
    return pa.StructArray.from_arrays(
        columns, FEATURES, mask=pa.array(words.counts == 0)
    )


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _repeated_ngram_fraction(
    words: Words, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one."""
    starts, offsets = words.windows(width)
    # Pack the text index into the top 24 bits so that a single sort keeps the n-grams grouped by text.
    ngram_keys = np.sort(
        parent_indices(offsets).astype(np.uint64) << 40
        | hash_runs(hashes, width)[starts] >> 24
    )
    return _flagged_fraction(ngram_keys[:-1] == ngram_keys[1:], offsets)
