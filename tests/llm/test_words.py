import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.arrays import hash_runs, rolling_min
from meterworks.llm.batches import as_bytes, slice_by_size, iter_sorted_groups
from meterworks.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWER_CASE_TABLE,
    VERBATIM_TABLE,
    split_words,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS

REFERENCE_TOKENISERS = {
    VERBATIM_TABLE: brute_force.split_on_space,
    LOWER_CASE_TABLE: lambda text: brute_force.split_on_space(
        brute_force.lower_ascii(text)
    ),
    ALPHANUMERIC_TABLE: brute_force.split_on_symbols,
}


def tokenise_texts(texts, translation_table=VERBATIM_TABLE):
    return split_words(
        as_bytes(pa.array(["skipped", *texts], pa.string()))[1:], translation_table
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(), max_size=5))
def test_split_words_matches_regex_tokenisers(texts):
    for translation_table, reference_split in REFERENCE_TOKENISERS.items():
        words = tokenise_texts(texts, translation_table)
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        assert words.joined(np.ones(words.total, bool)).to_pylist() == [
            " ".join(reference_split(t)).encode() for t in texts
        ]


def test_word_hashes_match_if_and_only_if_words_are_equal():
    swapped_block_words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    distinct_words = [
        *("a" * n for n in range(1, 40)),
        "a\x00",
        "a\x00\x00",
        *swapped_block_words,
    ]
    hashes = (
        tokenise_texts([" ".join(distinct_words), "\n".join(reversed(distinct_words))])
        .hashes()
        .tolist()
    )
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(distinct_words)


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 35])
def test_rolling_hash_and_min_cover_exact_window(width):
    values = np.tile(np.random.default_rng(0).integers(0, 2, 150).astype(np.uint64), 2)
    windows = brute_force.windows(values.tolist(), width)
    hashes = hash_runs(values, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(values, width).tolist() == [min(window) for window in windows]
    assert len(hash_runs(values[: width - 1], width)) == 0


def test_slices_cover_every_row_once():
    assert list(slice_by_size([4, 4, 4, 30, 0, 1], limit=8)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size([])) == []


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1, 1], [2, 2, 2], [3]]
