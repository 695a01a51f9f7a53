import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm.batches import as_bytes
from meterworks.llm.components import connected_components
from meterworks.llm.hamming_join import MultiIndex, cluster_signatures
from meterworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from meterworks.llm.shingles import compute_minhash_signatures, build_shingle_sets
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


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_random_words(rng, 1)[0]
    return words


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(100, 160)),
        (7, 7),
        (71, 72),
        (72, 70),
    ] * 2
    actual = connected_components(
        create_small_dataframe(spark, edges, "x long, y long")
    ).collect()
    assert sorted(actual) == sorted(
        brute_force.components({n for edge in edges for n in edge}, edges).items()
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 6, 2), MultiIndex(8, 2, 0)]
)
def test_signatures_within_max_distance_share_a_join_key(index):
    rng = np.random.default_rng(0)
    for matching_chunk in rng.integers(index.n_chunks, size=200):
        first = rng.integers(
            -(2**15), 2**15, (index.n_chunks, index.chunk_width), np.int16
        )
        # Worst case: all chunks but one exceed the per-chunk error limit by one.
        n_errors = index.chunk_errors + (np.arange(index.n_chunks) != matching_chunk)
        second = first ^ rng.permuted(
            np.arange(index.chunk_width) < n_errors[:, None], axis=1
        )
        assert (first != second).sum() == index.max_distance
        assert (
            len(np.intersect1d(*index.keys(np.stack([first.ravel(), second.ravel()]))))
            == 1
        )


def test_hamming_join_clusters_match_brute_force(spark):
    index = MultiIndex(n_chunks=2, chunk_width=5, chunk_errors=1)
    signatures = np.random.default_rng(1).integers(0, 4, (200, index.length))
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(200), 2)
        if (signatures[i] != signatures[j]).sum() <= 3
    ]
    signatures_df = create_small_dataframe(
        spark, enumerate(signatures.tolist()), "id long, signature array<smallint>"
    ).coalesce(2)
    actual = (
        cluster_signatures(signatures_df, index, block_rows=2)
        .select("id", "cluster")
        .collect()
    )
    assert dict(actual) == brute_force.components(
        {n for pair in similar_pairs for n in pair}, similar_pairs
    )


def test_minhash_mismatches_are_independent_with_jaccard_distance_probability():
    rng, distances = random.Random(0), []
    for _ in range(400):
        words = generate_random_words(rng, 100)
        shingle_sets = build_shingle_sets(
            as_bytes(pa.array([" ".join(words[:90]), " ".join(words[10:])])), 1
        )
        distances.append(
            np.not_equal(*compute_minhash_signatures(shingle_sets, 100)).sum()
        )
    assert np.mean(distances) == pytest.approx(20, abs=0.7)
    assert np.std(distances) == pytest.approx(4, abs=0.5)


def test_groups_match_brute_force_with_small_block_sizes(spark):
    rng = random.Random(2)
    base, template, borderline, long_doc = (
        generate_random_words(rng, n) for n in (120, 60, 104, 30_000)
    )
    edit_chain = [generate_random_words(rng, 150)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    word_lists = [
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(60)),
        *(template + generate_random_words(rng, rng.randint(3, 25)) for _ in range(40)),
        *edit_chain,
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 50),
            borderline[:103],
            borderline[:83],
            borderline[25:],
        ),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=4, block_signatures=8, block_bytes=6000)
    actual = collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts), config),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = brute_force.near_duplicate_groups(texts, 4)
    assert actual == [
        (size, component, component == doc_id)
        for doc_id, (size, component) in enumerate(expected)
    ]


def test_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark,
        ["one two", "one two", "three", "three", "one two", None],
        ids=[9, 5, 5, 7, None, 3],
    )
    assert sorted(map(tuple, near_duplicate_groups(docs_df).collect()), key=str) == [
        (3, 0, 3, True),
        (5, 1, 5, True),
        (5, 1, 5, True),
        (7, 1, 5, False),
        (9, 1, 5, False),
        (None, 1, None, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        ["same", "same", "SAME", "other", None, None, "same"],
        ids=[1, 1, 2, 3, 4, 5, None],
    )
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(docs_df)
    ).collect()
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == [
        "1",
        "3",
        "4",
        "5",
        "None",
    ]
    assert all(map(keeps_clashing_columns, deduplicated_rows))


def test_rejects_index_too_strict_for_similarity_threshold():
    with pytest.raises(ValueError, match="narrower chunks"):
        SimilarityConfig(percent=60)
    SimilarityConfig(percent=60, index=MultiIndex(n_chunks=40, chunk_width=3))
