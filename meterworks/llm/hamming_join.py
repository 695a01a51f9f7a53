"""A multi-index Hamming join (based on Norouzi, Punjani and Fleet, 2012) on signatures of 16-bit symbols.

A signature is split into chunks. If two signatures differ in fewer than ``n_chunks * (chunk_errors + 1)`` positions,
then by the pigeonhole principle some chunk has at most ``chunk_errors`` mismatches. Each chunk is indexed once per
combination of mismatch positions, with those positions omitted, so the two signatures share at least one join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, lit, size, when, zip_with

from meterworks.llm.arrays import mix64
from meterworks.llm.components import connected_components, find_label_edges
from meterworks.llm.skew import join_totals
from meterworks.runtime import materialise_to_parquet

BLOCK_SIGNATURES = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing parameters: the chunk layout and the number of mismatches allowed per chunk."""

    n_chunks: int = 20
    chunk_width: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_width

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per signature."""
        chunks = signatures.reshape(-1, self.n_chunks, self.chunk_width).astype(
            np.uint64
        )
        key_positions = np.array(
            list(
                combinations(
                    range(self.chunk_width), self.chunk_width - self.chunk_errors
                )
            )
        )
        keys = mix64(
            np.arange(self.n_chunks * len(key_positions), dtype=np.uint64)
        ).reshape(self.n_chunks, len(key_positions))
        for positions in key_positions.T:
            keys = mix64(keys + chunks[:, :, positions])
        return keys.reshape(len(signatures), self.n_chunks * len(key_positions)).astype(
            np.int64
        )

    def near(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose signature is within ``max_distance`` of the signature at ``row``."""
        distances = (signatures[candidates] != signatures[row]).sum(
            axis=1, dtype=np.uint16
        )
        return candidates[distances <= self.max_distance]


def cluster_signatures(
    signatures: DataFrame, index: MultiIndex, block_rows: int = BLOCK_SIGNATURES
) -> DataFrame:
    """Cluster (id, signature) rows with a similarity self-join, returning (id, cluster, centrality).

    Clusters are the connected components of the signature pairs within ``index.max_distance``. Ids with no match
    are omitted. ``centrality`` counts an id's key collisions with other ids.

    Each bucket member is first compared with the bucket's pivot (its smallest id), which resolves a bucket of near
    duplicates in one pass. Only members that remain unconnected are then compared with the rest.
    """

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(_to_matrix(batch["signature"], index))
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "id": np.repeat(batch["id"].to_numpy(), keys.shape[1]),
                }
            )

    def make_tile_matcher(tile: pa.Table):
        matrix = _to_matrix(tile["signature"], index)
        return lambda row, candidates: index.near(matrix, row, candidates)

    entries = signatures.mapInArrow(build_index_entries, "group long, id long")
    buckets = entries.groupBy("group").agg(
        F.min("id").alias("pivot"), (count("*") - 1).alias("n_others")
    )
    members = materialise_to_parquet(
        join_totals(entries, buckets.filter("n_others > 0"), "group")
    )
    labels = materialise_to_parquet(
        _assign_pivot_labels(members, signatures, index.max_distance)
    )

    labelled = members.join(labels, "id").select(
        "group", "id", "label", lit(1 / block_rows).alias("weight")
    )
    edges = labels.select("id", "label").union(
        find_label_edges(labelled, signatures, make_tile_matcher)
    )
    clusters = connected_components(edges).withColumnRenamed("component", "cluster")
    return clusters.join(labels.drop("label"), "id")


def _assign_pivot_labels(
    members: DataFrame, signatures: DataFrame, max_distance: int
) -> DataFrame:
    """Return each member's centrality and label, the id reached by two hops to pivots within ``max_distance``."""
    pivot_pairs = members.groupBy("id", "pivot").agg(
        F.sum("n_others").alias("n_others")
    )
    pivot_pairs = pivot_pairs.join(
        signatures.toDF("pivot", "pivot_signature"), "pivot"
    ).join(signatures, "id")
    distance = size(
        array_remove(
            zip_with("signature", "pivot_signature", lambda a, b: a == b), True
        )
    )
    parent = F.min(when(distance <= max_distance, col("pivot")).otherwise(col("id")))
    parents = materialise_to_parquet(
        pivot_pairs.groupBy("id").agg(
            parent.alias("parent"), F.sum("n_others").alias("centrality")
        )
    )
    return parents.join(
        parents.select("id", "parent").toDF("parent", "label"), "parent"
    ).drop("parent")


def _to_matrix(signatures: pa.Array | pa.ChunkedArray, index: MultiIndex) -> np.ndarray:
    return pc.list_flatten(signatures).to_numpy().reshape(-1, index.length)
