import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterworks.operators import paging
from meterworks.operators.groupings import aggregate_grouping_sets
from meterworks.operators.isolation_forest import (
    expected_path_length,
    with_anomaly_score,
)
from meterworks.operators.least_squares import fit_linear_models, linear_prediction
from meterworks.operators.medians import grouped_medians
from meterworks.operators.running import running_sums
from meterworks.runtime import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, settings, collect_sorted_tuples

parametrize_data_sizes = pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_CONF], ids=["one_range", "many_ranges"]
)


@parametrize_data_sizes
def test_running_sums_match_reference_when_skewed_group_spans_all_ranges(spark, size):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randint(-5, 9))
        for n in range(300)
    ]
    expected = []
    for group in ("cold", "hot", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(amount for _, _, amount in group_rows))
        expected += sorted(
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums, strict=True)
        )
    with settings(spark, size):
        df = create_small_dataframe(spark, rows, "grp string, n int, amount int")
        assert (
            collect_sorted_tuples(
                running_sums(df, [col("n").desc()], {"sum": col("amount")}, ["grp"])
            )
            == expected
        )


@parametrize_data_sizes
def test_medians_are_exact_with_ties_weights_and_nulls(spark, size):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, 1.0, 1.0, rng.random()]), rng.randint(1, 3))
        for n in range(25)
        for _ in range(n)
    ]
    values_by_group = {
        n: [x for g, x, w in rows if g == n and x is not None for _ in range(w)]
        for n in range(25)
    }
    with settings(spark, size):
        actual = dict(
            grouped_medians(
                create_small_dataframe(spark, rows, "grp int, x double, w int"),
                ["grp"],
                "x",
                "w",
            ).collect()
        )
    assert actual == {
        group: statistics.median(values)
        for group, values in values_by_group.items()
        if values
    }


@pytest.mark.parametrize(
    "skip", [0, 7, paging.MAX_TOP_K_OFFSET, paging.MAX_TOP_K_OFFSET + 1, 29_998, 40_000]
)
def test_pagination_returns_correct_rows_at_any_offset(spark, skip):
    with settings(spark, LARGE_DATA_CONF):
        actual = paging.page(spark.range(30_000, 0, -1), ["id"], skip, 5).collect()
    assert [tuple(row) for row in actual] == [
        (n, n) for n in range(skip + 1, min(skip + 5, 30_000) + 1)
    ]


def test_least_squares_fits_each_group_with_collinear_features(spark):
    rows = [
        (slope, float(x), 2.0 * x, 7.0, 3.0 + slope * x)
        for slope in (-1, 4)
        for x in range(5)
    ]
    df = create_small_dataframe(
        spark, rows, "grp int, a double, b double, c double, y double"
    )
    features = ["a", "b", "c"]
    fitted_df = df.join(fit_linear_models(df, "grp", features, "y"), "grp")
    assert (
        fitted_df.agg(F.max(F.abs(linear_prediction(features) - col("y")))).first()[0]
        < 1e-9
    )


def anomaly_scores(spark, points, partitions=1, **options):
    df = create_small_dataframe(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id int, x double, y double",
    )
    scored_df = with_anomaly_score(
        df.repartition(partitions), "id", ["x", "y"], **options
    )
    return [
        score for _, score in collect_sorted_tuples(scored_df, "id", "anomaly_score")
    ]


def test_outliers_score_highest_regardless_of_partitioning(spark):
    inliers = np.random.default_rng(0).normal(size=(400, 2)).tolist()
    points = [(9.0, 9.0), (0.0, -12.0), (0.1, 0.1), (0.1, 0.1), *inliers]
    scores = anomaly_scores(spark, points, n_trees=60)
    assert set(np.argsort(scores)[-2:]) == {0, 1}
    assert scores[2] == scores[3] < 0.5
    assert anomaly_scores(spark, points, partitions=5, n_trees=60) == scores


def test_anomaly_scores_converge_to_expected_values(spark):
    # For values 0, 1 and 10, the first split isolates 10 with probability 0.9, 0 with probability 0.1, and never 1.
    expected = [2 ** (-length / expected_path_length(3)) for length in (1.9, 2, 1.1)]
    assert anomaly_scores(
        spark, [(0.0, 5.0), (1.0, 5.0), (10.0, 5.0)]
    ) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_identical_rows_get_neutral_anomaly_score(spark, n_rows):
    assert anomaly_scores(spark, [(1.0, 1.0)] * n_rows, n_trees=3) == pytest.approx(
        [0.5] * n_rows
    )


@pytest.mark.parametrize(
    "rows", [[("x", None, 1), ("x", 1, 2), (None, None, 4), (None, 1, None)] * 2, []]
)
def test_grouping_sets_match_separate_aggregations_with_null_keys(spark, rows):
    df = create_small_dataframe(spark, rows, "a string, b int, n int")
    aggregates = (F.sum("n").alias("n"), count("*"))
    groupings = [["a"], ["b", "a"], ["b"], ["a", "b"]]
    for grouping, actual_df in zip(
        groupings, aggregate_grouping_sets(df, groupings, *aggregates), strict=True
    ):
        expected_df = df.groupBy(*grouping).agg(*aggregates)
        assert (actual_df.columns, collect_sorted_tuples(actual_df)) == (
            expected_df.columns,
            collect_sorted_tuples(expected_df),
        )
