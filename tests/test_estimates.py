"""Check sketch-based estimates and clustering against brute-force results."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from meterworks.plain_sql import statement
from meterworks.quality import coverage
from meterworks.quality import queries as quality
from meterworks.reports import consumption, load_shapes
from meterworks.reports import queries as reports
from meterworks.schemas import HOURLY_READINGS
from tests.helpers import (
    LARGE_DATA_CONF,
    connect_duckdb,
    frame,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    reference_sql = f"SELECT zone_name, usage_type, list(kwh::DOUBLE) FROM ({statement('readings_with_energy')}) GROUP BY ALL"
    kwh_by_group = {
        (zone, usage): np.array(values)
        for zone, usage, values in connect_duckdb(folder).sql(reference_sql).fetchall()
    }
    actual = reports.approx_consumption_quantiles(spark, folder).collect()

    assert {row[:2]: row.n_readings for row in actual} == {
        group: len(values) for group, values in kwh_by_group.items()
    }
    for row in actual:
        for name, quantile in consumption.QUANTILES.items():
            assert (kwh_by_group[row[:2]] < row[name]).sum() <= (
                quantile + 0.001
            ) * row.n_readings + 1
            assert (kwh_by_group[row[:2]] <= row[name]).sum() >= (
                quantile - 0.001
            ) * row.n_readings - 1


def test_approx_distinct_meters_are_within_five_percent_at_all_cube_levels(
    spark, folder
):
    reference_sql = """
        SELECT zone_name, month, count(*), count(DISTINCT meter_id)
        FROM (SELECT meter_id, zone_name, date_trunc('month', read_on)::DATE AS month FROM raw_readings)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY CUBE (zone_name, month) HAVING count(*) > 0 ORDER BY ALL
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05))
        for row in connect_duckdb(folder).sql(reference_sql).fetchall()
    ]
    assert (
        collect_sorted_tuples(quality.approx_reporting_meters(spark, folder))
        == expected
    )


def test_heavy_hitters_are_meters_above_two_percent_of_readings(spark, folder):
    reference_sql = """
        SELECT meter_id, count(*) AS n, sum(count(*)) OVER () AS total FROM raw_readings WHERE meter_id IS NOT NULL
        GROUP BY meter_id QUALIFY n > 0.02 * total ORDER BY ALL
    """
    assert (
        collect_sorted_tuples(quality.approx_flooding_meters(spark, folder))
        == connect_duckdb(folder).sql(reference_sql).fetchall()
    )


def test_finds_heavy_hitter_interleaved_with_unique_ids(spark):
    meter_id_col = when(col("id") % 49 == 0, "flood").otherwise(
        col("id").cast("string")
    )
    readings_df = spark.range(0, 49_000, numPartitions=5).select(
        meter_id_col.alias("meter_id")
    )
    assert collect_sorted_tuples(coverage.find_heavy_hitter_meters(readings_df)) == [
        ("flood", 1000, 49_000)
    ]


def test_clusters_are_converged_compact_and_deterministic(spark, medium_dir):
    valid_readings_sql = "SELECT meter_id, hour(ts) AS hour, kwh::DOUBLE AS kwh FROM hourly_readings WHERE kwh >= 0"
    load_curves = (
        connect_duckdb(medium_dir)
        .sql(valid_readings_sql)
        .df()
        .pivot_table("kwh", "meter_id", "hour")
        .dropna()
    )
    shapes = load_curves.div(load_curves.sum(axis=1), axis=0).dropna()
    assignments = (
        reports.load_shape_clusters(spark, medium_dir)
        .toPandas()
        .set_index("meter_id")
        .sort_index()
    )
    assert list(assignments.index) == list(shapes.index)

    centroids = shapes.groupby(assignments.cluster_no).mean()
    sq_distances = ((shapes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index[sq_distances.argmin(axis=1)]) == list(
        assignments.cluster_no
    )
    np.testing.assert_allclose(
        assignments.sq_distance, sq_distances.min(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(assignments.night_share, shapes.iloc[:, :6].sum(axis=1))
    assert (
        assignments.sq_distance.sum()
        < 0.75 * ((shapes - shapes.mean()) ** 2).to_numpy().sum()
    )
    with settings(spark, LARGE_DATA_CONF):
        rerun_assignments = collect_sorted_tuples(
            reports.load_shape_clusters(spark, medium_dir), "meter_id", "cluster_no"
        )
    assert rerun_assignments == list(assignments.cluster_no.items())


def test_shapes_become_centroids_when_fewer_than_clusters(spark):
    hourly_kwh_by_meter = {
        "flat": [1] * 24,
        "twin": [2] * 24,
        "idle": [0] * 24,
        "short": [1] * 23,
        "faulty": [-1] + [1] * 23,
    }
    rows = [
        (meter_id, datetime(2025, 1, 1, hour), kwh)
        for meter_id, values in hourly_kwh_by_meter.items()
        for hour, kwh in enumerate(values)
    ]
    actual = collect_sorted_tuples(
        load_shapes.cluster_load_shapes(frame(spark, HOURLY_READINGS, rows))
    )
    assert actual == [
        (meter_id, pytest.approx(0.25), 0, pytest.approx(0))
        for meter_id in ("flat", "twin")
    ]


def test_clustering_raises_when_not_converged(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(load_shapes, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        reports.load_shape_clusters(spark, medium_dir)
