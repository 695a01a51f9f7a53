"""Word splitting for batches of texts, with words stored as offsets into a single byte buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterworks.llm.arrays import (
    HASH_PADDING,
    binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    hash_spans,
    concat_ranges,
)

SPACE = ord(" ")

# Byte translation tables for text normalisation. Each maps separators to spaces; lowercasing only affects A-Z.
VERBATIM_TABLE = bytes(SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
LOWER_CASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """A batch of texts split into words.

    ``data[starts[i]:starts[i + 1]]`` is word ``i`` plus a trailing space; ``bounds`` holds each text's word offset.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def total(self) -> int:
        """The total word count across all texts."""
        return len(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts[:-1], self.starts[1:] - 1)

    def phrase_hashes(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of ``n_words`` words at each start index."""
        return hash_spans(
            self.data,
            self.starts[start_indices],
            self.starts[start_indices + n_words] - 1,
        )

    def phrases(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> pa.LargeBinaryArray:
        """Return the space-separated n-gram of ``n_words`` words at each start index."""
        lengths = self.starts[start_indices + n_words] - 1 - self.starts[start_indices]
        return binary_array(
            self.data[concat_ranges(self.starts[start_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words in a text, as a ragged array by text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def joined(self, keep_mask: np.ndarray) -> pa.LargeBinaryArray:
        """Rebuild each text from the words selected by ``keep_mask``, joined by spaces."""
        lengths = np.diff(self.starts)
        data = self.data[: self.starts[-1]][np.repeat(keep_mask, lengths)]
        return pc.binary_slice(
            binary_array(data, lengths_to_offsets(lengths * keep_mask)[self.bounds]),
            0,
            -1,
        )


def split_words(texts: pa.LargeBinaryArray, translation_table: bytes) -> Words:
    """Normalise UTF-8 texts with one of the translation tables above and split them into words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    raw, text_offsets = unpack_binary_array(
        pc.binary_join_element_wise(texts, empty, space)
    )
    normalised = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = normalised != SPACE
    prev_in_word = np.roll(in_word, 1)
    data = normalised[in_word | prev_in_word]
    return Words(
        np.concatenate([data, np.zeros(HASH_PADDING, np.uint8)]),
        np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
        np.searchsorted(np.flatnonzero(in_word > prev_in_word), text_offsets),
    )
