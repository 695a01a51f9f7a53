"""Connected components, and blocked pairwise comparison to find the spanning edges needed to compute them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterworks.llm.batches import iter_sorted_groups
from meterworks.llm.skew import join_totals
from meterworks.runtime import materialise_to_parquet

# Takes a tile's rows and returns a function mapping (row index, candidate indices) to the matching candidates.
EdgePredicate = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (id, component) for a two-column edge list, where ``component`` is the smallest reachable id.

    In each iteration a vertex takes its smallest neighbour as its parent, shortcuts to its grandparent, and moves
    its other edges to the parent (based on Liu and Tarjan, 2019). The edge count never grows, and path lengths
    shrink by a constant factor. Parents are computed with aggregations and joins, so a high-degree vertex is split
    like any other skewed join key.
    """
    edges = materialise_to_parquet(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .select(*_canonical_edge(col("a"), col("b")))
        .distinct()
    )
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = join_totals(edges, parents.toDF("high", "high_parent"), "high")
        with_parents = join_totals(
            with_parents, parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("high_parent")
        source = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        target = coalesce("low_parent", "low")
        moved = (~is_parent_edge | col("low_parent").isNotNull()).alias("moved")
        edges = materialise_to_parquet(
            with_parents.filter(source != target).select(
                *_canonical_edge(source, target), moved
            )
        )
        if edges.filter("moved").isEmpty():
            ids = explode(array("high", "low")).alias("id")
            return edges.select(ids, col("low").alias("component")).distinct()


def find_label_edges(
    members: DataFrame, payloads: DataFrame, predicate: EdgePredicate
) -> DataFrame:
    """Return label edges that connect all ``predicate`` matches in each group, without emitting every matching pair.

    ``members`` has columns (group, id, label, weight). Members with the same label are already connected and are
    never compared. ``payloads`` has ``id`` and any columns the predicate reads. Each group is hash-partitioned into
    blocks with a total weight of about 1, and a tile is a pair of blocks. The label with the largest weight gets
    dedicated blocks that are never paired with each other, so the cost of a very large group that is already mostly
    connected is linear in its size.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = label_weights.groupBy("group").agg(
        F.max(struct("weight", "label")).alias("main"),
        F.sum("weight").alias("total"),
        count("*").alias("n"),
    )
    fits_one_block = col("total") <= 1
    block_layouts = group_stats.filter("n > 1").select(
        "group",
        when(~fits_one_block, col("main.label")).alias("main_label"),
        when(fits_one_block, 0).otherwise(ceil("main.weight")).alias("n_main"),
        when(fits_one_block, 1)
        .otherwise(ceil(col("total") - col("main.weight")))
        .alias("n_other"),
    )

    is_main = col("label") == col("main_label")
    n_main = col("n_main")
    n_other = col("n_other")
    block = when(is_main, n_other + pmod(xxhash64("id"), n_main)).otherwise(
        pmod(xxhash64("id"), n_other)
    )
    n_paired_blocks = when(is_main, n_other).otherwise(n_other + n_main)
    tiles = (
        join_totals(members, block_layouts, "group")
        .select(
            "group", "id", "label", block.alias("block"), n_paired_blocks.alias("n")
        )
        .join(payloads, "id")
        .withColumn("partner", explode(sequence(lit(0), col("n") - 1)))
        .select(
            xxhash64(
                "group", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            (col("block") <= col("partner")).alias("is_left"),
            (col("block") >= col("partner")).alias("is_right"),
            "label",
            *payloads.columns,
        )
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            edges = _find_spanning_edges(tile, predicate)
            if len(edges):
                yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    # A tile's spanning edges depend on row order, so sort to keep the output deterministic across task retries.
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "id", "label", xxhash64(*payloads.columns)
    )
    return sorted_tiles.mapInArrow(find_tile_edges, "a long, b long")


def _canonical_edge(source: Column, target: Column) -> tuple[Column, Column]:
    return greatest(source, target).alias("high"), least(source, target).alias("low")


def _find_spanning_edges(tile: pa.Table, predicate: EdgePredicate) -> np.ndarray:
    """Compare each left row with the right rows it is not yet connected to, returning fewer edges than rows."""
    labels = tile["label"].to_numpy().copy()
    is_pending = tile["is_right"].to_numpy().copy()
    find_matches, edges = predicate(tile), []
    for row in np.flatnonzero(tile["is_left"]):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        matched_labels = (
            labels[find_matches(row, candidates)] if len(candidates) else candidates
        )
        if len(matched_labels):
            edges += [(labels[row], label) for label in np.unique(matched_labels)]
            labels[np.isin(labels, matched_labels)] = labels[row]
    return np.array(edges, np.int64)
