"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008), which MLlib does not provide.

Anomalies take fewer random splits to isolate than normal rows. Spark draws each tree's sample, fits the
trees in parallel and scores every partition against the broadcast forest. Model size depends only on the
hyperparameters: 300 trees with 256 samples each take about 2 MB, regardless of how many rows are scored.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pandas_udf, struct

from meterworks.domain import SEED
from meterworks.operators.running import with_row_number

N_TREES = 300
SAMPLE_SIZE = 256

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_anomaly_score(
    rows: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``anomaly_score`` from 0 to 1 based on the non-null ``feature_cols``; higher is more anomalous.

    Sampling is based on the unique ``key``, so scores do not depend on the partitioning. ``rows`` is
    read several times and should be cheap to scan.
    """
    feature_cols = list(feature_cols)
    n_rows = rows.count()
    sample_size = min(sample_size, n_rows)
    if sample_size < 2:
        return rows.withColumn("anomaly_score", lit(0.5))

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_no = int(sample["tree_no"].iloc[0])
        points = sample.sort_values("position")[feature_cols].to_numpy(float)
        return pd.DataFrame(
            [(tree_no, *_grow_tree(points, np.random.default_rng([seed, 1, tree_no])))]
        )

    spark = rows.sparkSession
    trees_df = (
        _sample_per_tree(
            rows.select(key, *feature_cols), key, n_rows, n_trees, sample_size, seed
        )
        .repartition(min(n_trees, spark.sparkContext.defaultParallelism), "tree_no")
        .groupBy("tree_no")
        .applyInPandas(
            fit_tree,
            "tree_no int, columns array<int>, cuts array<double>, lengths array<double>",
        )
    )
    forest = spark.sparkContext.broadcast(
        [tuple(map(np.array, tree[1:])) for tree in sorted(trees_df.collect())]
    )

    @pandas_udf("double")
    def mean_path_length(batch: pd.DataFrame) -> pd.Series:
        points = batch.to_numpy(float)
        return pd.Series(
            sum(_path_lengths(points, *tree) for tree in forest.value) / n_trees
        )

    normalised_length = mean_path_length(struct(*feature_cols)) / expected_path_length(
        sample_size
    )
    return rows.withColumn("anomaly_score", F.pow(2.0, -normalised_length))


def expected_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_points`` normal points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


def _sample_per_tree(
    rows: DataFrame, key: str, n_rows: int, n_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Draw a uniform sample without replacement for each ``tree_no``, avoiding a cross join of rows and trees."""
    rng = np.random.default_rng([seed, 0])
    positions = [
        rng.choice(n_rows, sample_size, replace=False) + 1 for _ in range(n_trees)
    ]
    draws = pa.table(
        {
            "tree_no": np.arange(n_trees).repeat(sample_size),
            "position": np.concatenate(positions),
        }
    )
    return with_row_number(rows, [key], "position").join(
        broadcast(rows.sparkSession.createDataFrame(draws)), "position"
    )


def _grow_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an isolation tree and return its split features, split thresholds and leaf path lengths.

    The layout is a complete binary tree in which node i has children 2i and 2i + 1. A node without a split routes
    all points left, so every traversal takes the same number of steps.
    """
    max_depth = math.ceil(math.log2(len(points)))
    n_leaves = 2**max_depth
    features = np.zeros(n_leaves, np.int32)
    thresholds = np.full(n_leaves, np.inf)
    lengths = np.zeros(n_leaves)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            lengths[(node << (max_depth - depth)) - n_leaves] = (
                depth + expected_path_length(len(node_points))
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        features[node], thresholds[node] = feature, threshold
        right_mask = node_points[:, feature] > threshold
        stack += [
            (2 * node, depth + 1, node_points[~right_mask]),
            (2 * node + 1, depth + 1, node_points[right_mask]),
        ]
    return features, thresholds, lengths


def _path_lengths(
    points: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's path length in one tree, traversing it level by level."""
    row_indices = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    for _ in range(len(lengths).bit_length() - 1):
        node = 2 * node + (points[row_indices, features[node]] > thresholds[node])
    return lengths[node - len(lengths)]
