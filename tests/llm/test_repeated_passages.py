import random

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm import repeated_passages
from meterworks.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_clashing_columns,
    generate_random_words,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_words", "n_removed", "text")


@pytest.mark.parametrize("shard_bytes", [4_000, 1 << 22])
def test_removal_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(0)
    passage = generate_random_words(rng, 400)
    split_passage = generate_random_words(rng, 40)
    duplicated_passage = generate_random_words(rng, 60)
    excerpts = [
        passage[start : start + rng.randint(30, 200)]
        for start in rng.choices(range(300), k=25)
    ]
    word_lists = [
        *(
            generate_random_words(rng, rng.randint(0, 50))
            + excerpt
            + generate_random_words(rng, rng.randint(0, 50))
            for excerpt in excerpts
        ),
        *(
            words + ["between"] + words
            for words in (
                generate_random_words(rng, 34),
                generate_random_words(rng, 35),
            )
        ),
        *(
            split_passage,
            split_passage[:20],
            split_passage[20:],
            [word.upper() for word in split_passage],
        ),
        *[duplicated_passage] * 40,
        *(
            ["ha"] * 36,
            ["ho"] * 35,
            ["a", "b", "c"] * 50,
            generate_random_words(rng, 20_000) + passage[-36:],
        ),
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), shard_bytes=shard_bytes
    )
    assert collect_by_doc_id(
        cleaned_df, *RESULT_COLUMNS
    ) == brute_force.without_repeats(texts, 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (7, 3), (12, 2)])
def test_frequent_random_repeats_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [
        " ".join("a" * rng.randint(1, vocabulary) for _ in range(rng.randint(0, 40)))
        for _ in range(80)
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), window, shard_bytes=2_000
    )
    assert collect_by_doc_id(
        cleaned_df, *RESULT_COLUMNS
    ) == brute_force.without_repeats(texts, window)


def test_reports_spans_with_null_or_duplicate_ids_and_preserves_other_columns(spark):
    docs_df = documents(
        spark,
        ["a b c x a b c", "y a b c", "p q r", "p q r", None],
        ids=[1, None, 2, 2, 3],
    )
    rows = remove_repeated_passages(
        with_conflicting_columns(docs_df, "n_words"), window=3
    ).collect()
    assert sorted(
        (row["text"], row["n_words"], [tuple(span) for span in row["removed_spans"]])
        for row in rows
    ) == [
        ("", 0, []),
        ("", 3, [(0, 3)]),
        ("", 3, [(0, 3)]),
        ("x", 7, [(0, 3), (4, 7)]),
        ("y", 4, [(1, 4)]),
    ]
    assert all(map(keeps_clashing_columns, rows))


def test_removes_only_automaton_matches_when_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        repeated_passages, "hash_runs", lambda hashes, width: np.zeros_like(hashes)
    )
    monkeypatch.setattr(repeated_passages, "_AUTOMATON_BYTES", 4)
    shard = repeated_passages._Shard(
        pa.table({"shard": [0, 0], "text": ["a b c d", "ee f g"], "given": [1, 2]}), 2
    )
    cleaned = shard.clean(pa.table({"passage": [b"d ee", b"e f", b"f g"]}))
    assert [row["text"] for row in cleaned["result"].to_pylist()] == [b"a b c d", b"ee"]


def test_duplicate_texts_do_not_skew_shards(spark):
    texts = ["one text again and again"] * 1000 + [
        f"text number {n}" for n in range(2000)
    ]
    sharded_df = repeated_passages._assign_shards(documents(spark, texts), 8_000)
    assert (
        max(row["count"] for row in sharded_df.groupBy("shard").count().collect()) < 250
    )


def test_texts_are_shuffled_once(spark, small_dir):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet"), shard_bytes=100_000
    )
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text:string" in line for line in plan.splitlines())
        == 1
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
