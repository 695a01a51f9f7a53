"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is scored in one task
with a tiled matrix multiplication that keeps the top k per query. These partial results are then combined by tree
aggregation. Nothing is broadcast, so both sides may be of any size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from meterworks.llm.arrays import lengths_to_offsets, list_array, struct_array

BLOCK_VALUES = 1 << 20
FAN_IN = 32

_TILE_SCORES = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to the integer floor(scale * x); non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Ranks start at 1,
    ties go to the smaller id, and candidates with the query's own id are excluded. If both sides hold integers,
    scores are exact and clamped to the 64-bit range; otherwise they are doubles. Shorter vectors are treated as
    zero-padded. Rows with a null id, a null vector, or a null or non-finite component are dropped. Query rows are
    deduplicated; duplicate candidate rows can appear more than once.

    Each block or shard holds about ``block_values`` components, and each merge combines at most ``fan_in`` lists.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ).distinct(), _filter_valid_vectors(candidates, numeric_type)
    n_blocks = _estimate_partition_count(queries, block_values)
    n_shards = _estimate_partition_count(candidates, block_values)

    query_hash = xxhash64("vec_id", "embedding", size("embedding"))
    blocks = queries.select(
        "*",
        query_hash.alias("variant"),
        _hash_partition_id(n_blocks, "block"),
        _explode_partition_ids(n_shards, "shard"),
    )
    shards = candidates.select(
        "*",
        _explode_partition_ids(n_blocks, "block"),
        _hash_partition_id(n_shards, "shard"),
    )
    top_k_df = (
        blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            f"query_id long, variant long, shard long, best array<struct<cost: {numeric_type}, vec_id: long>>",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        top_k_df = top_k_df.groupBy(
            "query_id", "variant", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged_top_k)
        n_shards = math.ceil(n_shards / fan_in)
    return top_k_df.select(
        "query_id", posexplode(sort_array("best")).alias("place", "found")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "found.vec_id",
        (-col("found.cost")).alias("score"),
    )


def _is_finite(number: Column) -> Column:
    return coalesce(F.abs(number.cast("double")) < math.inf, lit(False))


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{number}>").alias("embedding"),
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("embedding", _is_finite))


def _estimate_partition_count(df: DataFrame, block_values: int) -> int:
    return math.ceil(
        (df.agg(F.sum(size("embedding") + 1)).first()[0] or 1) / block_values
    )


def _hash_partition_id(n_partitions: int, output_col: str) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_partitions)).alias(output_col)


def _explode_partition_ids(n_partitions: int, output_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1))).alias(
        output_col
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top k in one shard. Costs are negated scores, so an ascending sort also breaks ties by id."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"])
    candidates = _to_matrix(shard["embedding"])
    score_dtype = queries.dtype
    n_dims = min(queries.shape[1], candidates.shape[1])
    compute_dtype = _choose_exact_dtype(queries, candidates)
    queries = queries[:, :n_dims].astype(compute_dtype)
    candidates = candidates[:, :n_dims].astype(compute_dtype)

    costs = [np.zeros(0, score_dtype)]
    match_ids = [candidate_ids[:0]]
    counts = np.zeros(len(block), np.int64)
    tile_rows = max(_TILE_SCORES // max(len(shard), 1), 1)
    for start in range(0, len(block) if len(shard) else 0, tile_rows):
        tile = slice(start, start + tile_rows)
        scores = _clip_and_cast(queries[tile] @ candidates.T, score_dtype)
        mask = _top_k_mask(scores, query_ids[tile, None] != candidate_ids, k)
        costs.append(-scores[mask])
        match_ids.append(candidate_ids[np.nonzero(mask)[1]])
        counts[tile] = mask.sum(axis=1)
    matches = list_array(
        struct_array(cost=np.concatenate(costs), vec_id=np.concatenate(match_ids)),
        lengths_to_offsets(counts),
    )
    return pa.table(
        {
            "query_id": query_ids,
            "variant": block["variant"],
            "shard": block["shard"],
            "best": matches,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes integer dot products without overflow or precision loss."""
    if queries.dtype == np.float64:
        return np.float64
    max_l1_norm = np.abs(queries, dtype=float).sum(axis=1).max(initial=0)
    bound = max_l1_norm * np.abs(candidates, dtype=float).max(initial=0)
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _clip_and_cast(scores: np.ndarray, number: np.dtype) -> np.ndarray:
    if number == np.float64:
        return np.nan_to_num(scores, copy=False)
    return (
        scores.clip(-_INT64_MAX, _INT64_MAX) if scores.dtype == object else scores
    ).astype(number)


def _top_k_mask(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` eligible scores per row without sorting. Ties go to the lowest column index."""
    scores = np.where(is_eligible, scores, scores.min())
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & is_eligible
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= n_remaining)
    )
