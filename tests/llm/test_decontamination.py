import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.batches import as_bytes
from meterworks.llm.decontamination import BenchmarkIndex, find_contamination
from meterworks.llm.words import VERBATIM_TABLE, Words, split_words
from meterworks.llm.wu_manber import WuManber
from meterworks.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_clashing_columns,
    generate_random_words,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids")


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def tokenise_words(words):
    return split_words(as_bytes(pa.array([" ".join(words)])), VERBATIM_TABLE)


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(), st.integers(1, 10))
def test_search_matches_brute_force_on_heavily_contaminated_text(seed, ngram_size):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(4)]
    items = [
        (str(n), " ".join(rng.choices("ab", k=rng.randint(0, 14)))) for n in range(6)
    ]
    index = BenchmarkIndex(
        pa.table(list(zip(*items, strict=True)), ["item_id", "text"]), ngram_size
    )
    actual = [
        tuple(row.values()) for row in index.find(as_bytes(pa.array(texts))).to_pylist()
    ]
    assert actual == brute_force.measure_contamination(texts, items, ngram_size)


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    rng = random.Random(0)
    hashed_positions = []
    phrase_hashes = Words.phrase_hashes
    matcher = WuManber(
        tokenise_words(generate_random_words(rng, 209)), np.arange(200), 10
    )
    monkeypatch.setattr(
        Words,
        "phrase_hashes",
        lambda w, starts, n: hashed_positions.extend(starts)
        or phrase_hashes(w, starts, n),
    )
    assert (
        len(matcher.search(tokenise_words(generate_random_words(rng, 10_000)))[0]) == 0
    )
    assert len(hashed_positions) < 1_600


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "phrase_hashes",
        lambda words, positions, n: np.zeros(len(positions), np.uint64),
    )
    starts, patterns = WuManber(tokenise_words("abcd"), np.array([0, 2]), 2).search(
        tokenise_words("xcdbcab")
    )
    assert sorted(zip(starts, patterns, strict=True)) == [(1, 1), (5, 0)]


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_edge_cases_match_brute_force_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(1)
    item = generate_random_words(rng, 30)
    items = [
        (2, " ".join(item)),
        (10, " ".join(item[5:17])),
        (3, "Short, item!"),
        (3, "x"),
        (None, "no id here"),
    ]
    items += [items[0], (4, None), (5, ""), (6, "?!")]
    word_lists = [
        item[:9],
        item[9:18],
        generate_random_words(rng, 150_000) + item[4:16],
        item[:10] + ["gap"] + item[20:],
    ]
    texts = [
        *map(" ".join, word_lists),
        "-".join(item[:10]).title(),
        "a SHORT item",
        "No id here.",
        "shortitem",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_words", "contaminated"
    )
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(benchmark(spark, items)),
        shard_bytes=shard_bytes,
    )
    expected = brute_force.measure_contamination(texts, items, 10)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS, "contaminated") == [
        (*row, bool(row[1])) for row in expected
    ]
    assert expected[2][2] == ["10", "2"]
    assert keeps_clashing_columns(result_df.first())


def test_sharding_does_not_merge_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(
        spark, ["leak one", "leak one", "clean", "leak two"], ids=[1, 1, 1, None]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, "leak one"), (2, "leak two")]), shard_bytes=10
    )
    assert sorted(row["item_ids"] for row in result_df.collect()) == [
        [],
        ["1"],
        ["1"],
        ["2"],
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_by_doc_id(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        *RESULT_COLUMNS,
    ) == [(2, [], [])]
