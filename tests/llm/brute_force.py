"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from itertools import combinations


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_space(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_on_symbols(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(words, width):
    return set(windows(words, min(width, len(words)))) if words else set()


def components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_groups(texts, width, threshold_pct=80):
    """Return the distinct shingle count and component ID for each text."""
    shingle_sets = [
        shingles(split_on_space(lower_ascii(text)), width) for text in texts
    ]

    def is_similar(a, b):
        n_shared = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            else 0
        )
        return n_shared and 100 * n_shared >= threshold_pct * (
            len(a) + len(b) - n_shared
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return list(
        zip(
            map(len, shingle_sets),
            components(range(len(shingle_sets)), edges).values(),
            strict=True,
        )
    )


def without_repeats(texts, width):
    """Remove repeated n-grams and return (word count, removed word count, remaining text) for each text."""
    word_lists = [split_on_space(text) for text in texts]
    counts = Counter(ngram for words in word_lists for ngram in windows(words, width))
    results = []
    for words in word_lists:
        starts = [
            start
            for start, ngram in enumerate(windows(words, width))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        results.append(
            (
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def measure_contamination(texts, items, width):
    """Return (word count, matched word positions, matching benchmark item IDs) for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in shingles(split_on_symbols(text), width):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for words in map(split_on_symbols, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def top_k(queries, candidates, k):
    """Return each query's top ``k`` (query_id, rank, vec_id, score) rows by dot product, given (id, vector) lists."""
    rows = []
    for query_id, query in queries:
        costs = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), i)
            for i, v in candidates
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -cost)
            for rank, (cost, i) in enumerate(sorted(costs)[:k], start=1)
        ]
    return sorted(rows)
