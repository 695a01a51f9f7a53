"""Hashed word shingle sets, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meterworks.llm.arrays import (
    lengths_to_offsets,
    hash_runs,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)
from meterworks.llm.words import LOWER_CASE_TABLE, split_words

_SHINGLES_PER_BATCH = 1024


def build_shingle_sets(texts: pa.LargeBinaryArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts, LOWER_CASE_TABLE)
    hashes = words.hashes()
    shingles, sets = hash_runs(hashes, width), []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(mix64(hash_runs(hashes[start:end], end - start)))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
    return sets


def compute_minhash_signatures(sets: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Return one signature per set: the low 16 bits of its minimum hash under each of ``length`` permutations."""
    multipliers = (
        mix64(np.arange(length, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
    )
    min_hashes = np.full((len(sets), length), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(min_hashes, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(row, permuted.min(axis=1), out=row)
    return min_hashes.astype(np.int16)


def meets_jaccard_threshold(percent: int, n_shared, first_size, second_size):
    """Return whether Jaccard similarity is at least ``percent``, given the intersection size and both set sizes."""
    return 100 * n_shared >= percent * (first_size + second_size - n_shared)


class SetCollection:
    """Sets with dictionary-encoded elements, for vectorised one-to-many intersection."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.bounds = lengths_to_offsets(self.sizes)
        distinct, self.elements = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(distinct), bool)
        self.n_shareable = row_sums(
            np.bincount(self.elements)[self.elements] > 1, self.bounds
        )

    def similar(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with ``row`` is at least ``percent``."""
        max_shared = np.minimum(self.n_shareable[row], self.n_shareable[candidates])
        candidates = candidates[
            meets_jaccard_threshold(
                percent, max_shared, self.sizes[row], self.sizes[candidates]
            )
        ]
        row_elements = self.elements[self.bounds[row] : self.bounds[row + 1]]
        sizes = self.sizes[candidates]
        self.marks[row_elements] = True
        n_shared = row_sums(
            self.marks[self.elements[concat_ranges(self.bounds[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self.marks[row_elements] = False
        return candidates[
            meets_jaccard_threshold(percent, n_shared, self.sizes[row], sizes)
        ]
