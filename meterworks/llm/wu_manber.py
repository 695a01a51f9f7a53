"""Word-level Wu-Manber multi-pattern search (1994).

Multiple cursors scan a batch of texts in lockstep. Each hashes the last block of words in its window and looks up
in the shift table how far it can advance without missing a match. Where the shift is zero, the block's hash bucket
gives the candidate patterns, which are verified by byte comparison.
"""

import numpy as np
import pyarrow.compute as pc

from meterworks.llm.arrays import concat_ranges
from meterworks.llm.batches import slice_by_size
from meterworks.llm.words import Words

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_SLOTS_PER_PATTERN = 16
_COMPARISONS_PER_BATCH = 1 << 14


class WuManber:
    """Matches fixed-length patterns, given as the ``length`` words of ``source`` at each of ``pattern_starts``."""

    def __init__(self, source: Words, pattern_starts: np.ndarray, length: int):
        self.source = source
        self.first = pattern_starts
        self.length = length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - self.block + 1
        self.shifts = np.full(
            _SLOTS_PER_PATTERN * (len(pattern_starts) + length),
            max_shift,
            np.min_scalar_type(length),
        )
        for offset in range(max_shift):
            self.shifts[self._slots(source, pattern_starts + offset)] = (
                max_shift - 1 - offset
            )
        lookup_keys = self._entries(source, pattern_starts)
        self.patterns = np.argsort(lookup_keys)
        self.entries = lookup_keys[self.patterns]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match within a text, including overlapping ones."""
        starts = self._possible_starts(words)
        lookup_keys = self._entries(words, starts)
        low = np.searchsorted(self.entries, lookup_keys)
        n_candidates = np.searchsorted(self.entries, lookup_keys, "right") - low
        matches = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_size(n_candidates, _COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[batch], n_candidates[batch])
            pattern_ids = self.patterns[concat_ranges(low[batch], n_candidates[batch])]
            is_match = pc.equal(
                words.phrases(positions, self.length),
                self.source.phrases(self.first[pattern_ids], self.length),
            )
            matches.append(np.stack([positions, pattern_ids])[:, np.asarray(is_match)])
        return tuple(np.concatenate(matches, axis=1))

    def _possible_starts(self, words: Words) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_starts = words.total - self.length + 1
        cursors = np.arange(0, n_starts, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        starts = np.concatenate(candidates)
        return starts[
            starts + self.length
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return words.phrase_hashes(starts, self.block) % len(self.shifts)

    def _entries(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Pack the last block's bucket and a prefix hash into a lookup key, so large buckets can be binary-searched."""
        prefix_length = self.length - self.block
        return (
            self._slots(words, starts + prefix_length) << 32
            | words.phrase_hashes(starts, max(prefix_length, 1)) >> 32
        )
