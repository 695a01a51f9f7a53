import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterworks.llm import byte_bpe
from meterworks.llm.batches import as_bytes
from meterworks.llm.tables import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from meterworks.llm.token_counts import MergeTable, TokenCounter, count_tokens
from meterworks.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_clashing_columns,
    build_tiktoken_encoding,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*" .,\n", "  ", "\u00a0", "\u3000", "'s", "'", "aa", "The", "1", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4)).map("".join)
    | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
)
LONG_TEXT = "Tokens of a very long text, número 7. " * 30_000


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBPE(resolve_tokenizer_path(BYTE_BPE))


def test_each_sequence_merges_leftmost_lowest_rank_pair_first():
    a, b, aa, ab, aaa = range(5)
    table = MergeTable(np.array([(a, a, aa), (a, b, ab), (aa, a, aaa)]))
    sequences = [[a, a, a], [a], [a, a, a, b], [b, a], [a] * 5, [a, b, a, b], [a, a, b]]
    token_counts = table.count_survivors(
        np.concatenate(sequences), np.array([len(s) for s in sequences])
    )
    assert token_counts.tolist() == [1, 1, 2, 2, 2, 2, 2]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1))
def test_splitting_sequences_preserves_counts_when_two_merges_produce_same_token(
    sequences,
):
    a, b, c, bc, ab, aa, abc, abca, cabc, aaabc = range(10)
    merges = [
        (b, c, bc),
        (a, b, ab),
        (a, a, aa),
        (ab, c, abc),
        (a, bc, abc),
        (abc, a, abca),
        (c, abc, cabc),
    ]
    table = MergeTable(np.array([*merges, (aa, abc, aaabc)]))
    symbols = np.concatenate(sequences)
    lengths = np.array([len(s) for s in sequences])
    unsplit_counts = table.count_survivors(symbols, lengths)
    assert (
        table.count_survivors(symbols, lengths, cut_from=1).tolist()
        == unsplit_counts.tolist()
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_long_word_token_count_is_exact_with_bounded_merge_steps(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    counter = TokenCounter(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    subwords = sorted(
        token
        for token in reference_tokenizer.get_vocab()
        if token.isascii() and token.isalpha()
    )
    texts = [
        "".join(random.Random(0).choices(subwords, k=20_000)),
        "a short one",
        "a" * 5_001,
    ]
    with mock.patch.object(
        counter.merges, "_rank", wraps=counter.merges._rank
    ) as rank_spy:
        counts = counter.count(as_bytes(pa.array(texts))).field("n_tokens").to_pylist()
    assert counts == [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert rank_spy.call_count < 500


def test_rejects_merges_that_cannot_run_in_rank_order():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_library(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    counter = TokenCounter(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None)
    @given(TEXTS)
    def check_counts(texts):
        counts = counter.count(as_bytes(pa.array(texts))).field("n_tokens").to_pylist()
        assert counts == [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]

    check_counts()


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens"),
        resolve_tokenizer_path(WORD_BPE),
    )
    expected = [
        (len((text or "").encode()), len(reference_tokenizer.encode(text or "")))
        for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected
    assert keeps_clashing_columns(counts_df.first())


@pytest.mark.parametrize("name", [BYTE_BPE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_source_text(name):
    bpe = byte_bpe.ByteBPE(resolve_tokenizer_path(name))
    reference_encoding = build_tiktoken_encoding(name)

    @settings(deadline=None, database=None)
    @given(TEXTS)
    def check_round_trip(texts):
        rows = bpe.encode_texts(
            as_bytes(pa.array(texts)), list(byte_bpe.OUTPUT_COLUMN_TYPES)
        ).to_pylist()
        for text, row in zip(texts, rows, strict=True):
            assert (
                row["token_ids"]
                == reference_encoding.encode_ordinary(text)
                == np.frombuffer(row["packed_ids"], "<u4").tolist()
            )
            assert (
                list(zip(row["token_starts"], row["token_ends"], strict=True))
                == bpe.tokenizer.encode(text).offsets
            )
            assert row["decoded_bytes"] == text.encode()

    check_round_trip()


def test_round_trip_handles_edge_case_rows(spark, bpe):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded_text"
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, bpe), bpe)
    assert collect_by_doc_id(
        decoded_df.select("doc_id", "decoded_text"), "decoded_text"
    ) == [text or "" for text in texts]
    assert keeps_clashing_columns(decoded_df.first())


def test_handles_multibyte_character_split_across_tokens(spark, bpe):
    row = byte_bpe.encode(
        documents(spark, ["a🙂"]), bpe, list(byte_bpe.OUTPUT_COLUMN_TYPES)
    ).first()
    assert (row["token_starts"], row["token_ends"], row["n_split_tokens"]) == (
        [0, 1, 1],
        [1, 2, 2],
        1,
    )
    sequences = [
        row["token_ids"],
        row["token_ids"][:2],
        [],
        None,
        [64, None],
        [64, -1],
        [10**6],
    ]
    decoded_df = byte_bpe.decode(
        create_small_dataframe(
            spark, enumerate(sequences), "doc_id long, token_ids array<int>"
        ),
        bpe,
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "a🙂",
        "a\ufffd",
        "",
        None,
        None,
        None,
        None,
    ]
