import random

from meterworks.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_frequent_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    pages = [
        ("a", "first\nShare this\n\nlocal\nlocal\ntwo sites"),
        ("a", "local\nShare this"),
        ("b", "  Share this\r\ntwo sites\n\nshare this\n"),
        ("", "Share this"),
        (None, "two sites\nShare this\n\n" + "long " * 300_000),
        ("c", None),
        ("d", ""),
    ]
    sources, texts = zip(*pages, strict=True)
    cleaned_df = remove_boilerplate(
        documents(spark, texts, sources=sources), min_sites=3
    )
    assert collect_by_doc_id(cleaned_df, "n_lines", "n_removed", "text") == [
        (6, 1, "first\n\nlocal\nlocal\ntwo sites"),
        (2, 1, "local"),
        (5, 1, "two sites\n\nshare this\n"),
        (1, 1, ""),
        (4, 1, "two sites\n\n" + "long " * 300_000),
        (0, 0, None),
        (0, 0, ""),
    ]


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [3, 90, *range(190, 211), 600]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(600)
    ]
    lines_df = hash_lines(
        documents(spark, texts, sources=[f"site {n}" for n in range(600)])
    )
    frequent_lines = find_frequent_lines(
        lines_df, min_sites=200, sketch_bits=8
    ).collect()
    assert sorted(row["n_sites"] for row in frequent_lines if row["is_exact"]) == list(
        range(200, 211)
    )
    assert [row["n_sites"] > 450 for row in frequent_lines if not row["is_exact"]] == [
        True
    ]


def test_spare_copies_preserves_duplicate_articles(spark):
    texts = [
        "A copied article.\nBye",
        "A copied article.\nBye",
        "An article of its own.\nBye",
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, texts, sources=["a", "b", "c"]), min_sites=2, spare_copies=True
    )
    assert collect_by_doc_id(cleaned_df, "n_removed", "text") == [
        (0, texts[0]),
        (0, texts[1]),
        (1, "An article of its own."),
    ]


def test_spare_copies_exempts_only_lines_of_duplicate_articles(spark):
    # All pages are synthetic.
    rng = random.Random(0)
    licence, quoted = prose(rng, 300), prose(rng, 100)
    article = "\n".join(prose(rng, 60) for _ in range(3))
    unique_bodies = [prose(rng, n_words) for n_words in [5] * 3 + [200] * 12]
    pages = [
        *((f"{body}\n{licence}", body) for body in unique_bodies[:10]),
        *((f"{body}\n{quoted}\nShare this", body) for body in unique_bodies[10:]),
        *((text, text) for text in [article] * 3 + [f"{article} Indeed."]),
        *((text, text) for text in [quoted] * 7 + [f"{quoted}\nIndeed."]),
        (f"{article}\nShare this", article),
        (f"{article}\n{licence}", article),
        (f"{quoted}\nShare this", quoted),
        ("Share this", ""),
    ]
    sources = [f"site {n}" for n in range(len(pages))]
    docs_df = documents(
        spark,
        [text for text, _ in pages],
        [n % 2 or None for n in range(len(pages))],
        sources,
    )
    rows = remove_boilerplate(docs_df, spare_copies=True).collect()
    expected = zip(sources, (text for _, text in pages), strict=True)
    assert sorted((row.source, row.text) for row in rows) == sorted(expected)


def test_handles_null_ids_and_duplicates_and_preserves_extra_columns(spark):
    texts = ["menu\none", "menu\none", "two\nmenu", "three\nmenu", *EDGE_CASE_TEXTS]
    n_edge_cases = len(EDGE_CASE_TEXTS)
    docs_df = documents(
        spark,
        texts,
        ids=[1, 1, 1, None] + [None] * n_edge_cases,
        sources=["a", "a", "b", "b"] + ["a"] * n_edge_cases,
    )
    rows = remove_boilerplate(
        with_conflicting_columns(docs_df, "n_lines"), min_sites=2
    ).collect()
    assert sorted(str(row["text"]) for row in rows) == sorted(
        map(str, ["one", "one", "two", "three", *EDGE_CASE_TEXTS])
    )
    assert all(map(keeps_clashing_columns, rows))
