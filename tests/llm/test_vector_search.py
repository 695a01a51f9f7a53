import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterworks.llm.vector_search import quantise, top_k
from meterworks.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows, element_type="long"):
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block_values", [60, 1 << 20])
def test_top_k_matches_brute_force_across_merge_levels(spark, block_values):
    rows_with_ties = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (150, 3)).tolist())
    )
    neighbours_df = top_k(
        make_vectors_df(spark, rows_with_ties[::5]),
        make_vectors_df(spark, rows_with_ties),
        k=7,
        block_values=block_values,
        fan_in=3,
    )
    assert collect_sorted_rows(neighbours_df) == brute_force.top_k(
        rows_with_ties[::5], rows_with_ties, 7
    )


@pytest.mark.parametrize("size", [2**28, 2**31])
def test_large_integer_scores_are_exact(spark, size):
    rows = [(1, [size + 1, 1]), (2, [size + 1, 2]), (3, [size + 1, 3])]
    assert collect_sorted_rows(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), k=1)
    ) == brute_force.top_k(rows, rows, 1)


def test_top_k_handles_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (8, [3e38]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows, "float"), "block", "score"
    )
    vectors_df = vectors_df.withColumn("embedding", quantise(col("embedding")))
    neighbours_df = top_k(
        vectors_df.filter("vec_id IS NULL OR vec_id IN (0, 4, 5, 6, 7)"), vectors_df
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 1, 1024 * 512),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]


def test_top_k_handles_floating_point_vectors_and_empty_inputs(spark):
    rows = [(1, [0.5, 0.25]), (2, [1.5, 0.0]), (3, [-1.0, 8.0])]
    vectors_df = make_vectors_df(spark, rows, "double")
    empty_df = make_vectors_df(spark, [], "double")
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == brute_force.top_k(
        rows, rows, 10
    )
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )
