"""Group near-duplicate documents using MinHash signatures and a multi-index Hamming join.

1. Compute a signature for each text, and deduplicate texts with identical shingle sets to one representative.
2. Cluster representatives with similar signatures using the Hamming join.
3. Verify candidate edges within each cluster on the full shingle sets: first against the most central text, then
   between the texts that are still unconnected. Only texts in the same cluster are compared.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from meterworks.llm.arrays import list_array, struct_array
from meterworks.llm.batches import as_bytes, apply_text_udf, slice_by_size
from meterworks.llm.components import connected_components, find_label_edges
from meterworks.llm.hamming_join import BLOCK_SIGNATURES, MultiIndex, cluster_signatures
from meterworks.llm.shingles import (
    SetCollection,
    compute_minhash_signatures,
    meets_jaccard_threshold,
    build_shingle_sets,
)
from meterworks.llm.skew import join_totals
from meterworks.runtime import broadcast_if_small, materialise_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts with at least ``percent`` Jaccard similarity on ``shingle_words``-word shingles.

    The default index finds all signatures that differ in up to 39 of 100 positions. The false negative rate is 1 in
    280,000 at exactly 80 percent similarity, and 1 in a billion at 85 percent. For a lower ``percent``, use
    narrower chunks. Each task compares two blocks of about ``block_signatures`` signatures or ``block_bytes``
    of text each; block sizes do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    index: MultiIndex = MultiIndex()
    block_signatures: int = BLOCK_SIGNATURES
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if (
            100 * (self.index.max_distance + 1)
            < 1.5 * (100 - self.percent) * self.index.length
        ):
            raise ValueError(
                f"{self.index} would miss many pairs at {self.percent} percent; use narrower chunks"
            )

    def sign(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return the size, digest and MinHash signature of each text's shingle set."""
        sets = build_shingle_sets(texts, self.shingle_words)
        length = self.index.length
        return struct_array(
            n_shingles=pa.array([len(shingles) for shingles in sets]),
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            signature=list_array(
                compute_minhash_signatures(sets, length).ravel(),
                np.arange(len(sets) + 1) * length,
            ),
        )

    def compare_pairs(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Yield boolean arrays indicating whether each pair of texts meets the Jaccard threshold."""
        for batch in batches:
            left, right = map(as_bytes, batch)
            for rows in slice_by_size(
                pc.add(pc.binary_length(left), pc.binary_length(right))
            ):
                pairs = zip(
                    *(
                        build_shingle_sets(texts[rows], self.shingle_words)
                        for texts in (left, right)
                    ),
                    strict=True,
                )
                sizes = [
                    (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
                    for a, b in pairs
                ]
                yield pa.array(
                    meets_jaccard_threshold(self.percent, *np.array(sizes).T)
                )

    def linked_in(self, tile: pa.Table):
        """Build a matcher for a tile of texts that filters by signature distance, then by exact Jaccard similarity."""
        sets = build_shingle_sets(as_bytes(tile["text"]), self.shingle_words)
        signatures = compute_minhash_signatures(sets, self.index.length)
        collection = SetCollection(sets)
        return lambda row, others: collection.similar(
            row, self.index.near(signatures, row, others), self.percent
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs``; other input columns are ignored.

    The full ``text`` is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single
    shingle. ``component_id`` is the smallest integer ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts without words match nothing. Rows that share an id count as one document with the
    matches of all those rows. A row with a null id matches nothing, has a null component, and is kept.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string").alias("text")
    )
    sketch = apply_text_udf(
        similarity.sign, "n_shingles long, digest binary, signature array<smallint>"
    )
    sketches = materialise_to_parquet(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("id"), first("signature").alias("signature")
    )
    distinct_sets = materialise_to_parquet(distinct_sets)
    exact_matches = valid_sketches.join(
        distinct_sets.select("digest", col("id").alias("original")), "digest"
    )

    clusters = cluster_signatures(
        distinct_sets.drop("digest"), similarity.index, similarity.block_signatures
    )
    candidates = materialise_to_parquet(
        texts.join(broadcast_if_small(clusters), "id").distinct()
    )
    edges = exact_matches.select("id", "original").union(
        _verify_candidate_edges(candidates, similarity)
    )

    component = coalesce("component", "id")
    return sketches.join(connected_components(edges), "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Kept rows with a non-null id are also deduplicated on (doc_id, text).
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    ids = materialise_to_parquet(ids.drop("count"))
    unique_docs = docs.join(
        broadcast_if_small(ids, bounded_by=ids),
        docs["doc_id"] == ids["doc_id"],
        "left_anti",
    )
    repeated_ids = ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids, bounded_by=ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _verify_candidate_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that give the same components as exact pairwise Jaccard comparison within each cluster.

    ``candidates`` has columns (id, text, cluster, centrality).
    """
    candidates = candidates.filter(col("text").rlike(r"[^ \t-\r]"))
    centre = F.max(struct("centrality", "id", "text")).alias("centre")
    with_centre = join_totals(
        candidates, candidates.groupBy("cluster").agg(centre), "cluster"
    )
    matches_centre = arrow_udf(similarity.compare_pairs, "boolean")(
        "text", "centre.text"
    )
    members = with_centre.select(
        col("cluster").alias("group"),
        "id",
        when(matches_centre, col("centre.id")).otherwise(col("id")).alias("label"),
        greatest(
            octet_length("text") / similarity.block_bytes,
            lit(1 / similarity.block_signatures),
        ),
    )
    members = materialise_to_parquet(members.toDF("group", "id", "label", "weight"))
    label_edges = find_label_edges(
        members, candidates.select("id", "text"), similarity.linked_in
    )
    return members.select("id", "label").union(label_edges)
