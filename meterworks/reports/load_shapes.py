"""K-means clustering of meters into behavioural peer groups by daily load shape."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meterworks.domain import SEED
from meterworks.functions.stats import mean, is_non_constant
from meterworks.operators.layout import reproducible_layout
from meterworks.reports.hourly import filter_valid_messages
from meterworks.runtime import checkpoint, run_concurrently

N_CLUSTERS = 5
NIGHT_HOURS = 6

# A single initialisation often wastes clusters on a few outlier meters, so fit several and keep the best.
KMEANS_INIT_MODES = ("k-means||", "k-means||", "random", "random")

# Each fit runs to convergence. Reaching this iteration limit raises an error.
MAX_ITERATIONS = 100_000

_HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]


def compute_load_shapes(hourly: DataFrame) -> DataFrame:
    """Normalise each meter's mean daily load curve into shares ``hour_0`` to ``hour_23``.

    Meters without data for all 24 hours or with zero consumption are excluded.
    """
    by_meter_hour = filter_valid_messages(hourly).groupBy(
        "meter_id", F.hour("ts").alias("hour_no")
    )
    curves = (
        by_meter_hour.agg(mean("kwh").alias("mean_kwh"))
        .groupBy("meter_id")
        .agg(
            sort_array(collect_list(struct("hour_no", "mean_kwh")))
            .getField("mean_kwh")
            .alias("curve")
        )
        .withColumn("day_kwh", aggregate("curve", lit(0.0), lambda acc, kwh: acc + kwh))
        .filter((size("curve") == len(_HOUR_COLUMNS)) & (col("day_kwh") > 0))
    )
    shares = (
        (col("curve")[hour] / col("day_kwh")).alias(name)
        for hour, name in enumerate(_HOUR_COLUMNS)
    )
    return curves.select("meter_id", *shares)


def cluster_load_shapes(
    hourly: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each meter's night-time consumption share, k-means cluster and squared distance to the centroid."""
    shapes = checkpoint(compute_load_shapes(hourly))
    n_meters, shapes_differ = shapes.agg(
        count("*"), is_non_constant(xxhash64(*_HOUR_COLUMNS))
    ).first()
    if shapes_differ:
        assembler = VectorAssembler(inputCols=_HOUR_COLUMNS, outputCol="features")
        features = assembler.transform(
            reproducible_layout(shapes, "meter_id", n_meters)
        )
        clustered = _fit_best_kmeans(features, n_clusters, seed).transform(features)
    else:
        clustered = shapes.withColumn("cluster_no", lit(0))

    centroids = clustered.groupBy("cluster_no").agg(
        array(*map(avg, _HOUR_COLUMNS)).alias("centre")
    )
    sq_distance = sum(
        (col(name) - col("centre")[hour]) ** 2
        for hour, name in enumerate(_HOUR_COLUMNS)
    )
    # There is one centroid per cluster, so the broadcast is bounded by n_clusters.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "meter_id",
        sum(map(col, _HOUR_COLUMNS[:NIGHT_HOURS])).alias("night_share"),
        "cluster_no",
        sq_distance.alias("sq_distance"),
    )


def _fit_best_kmeans(features: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit one model per initialisation and return the one with the lowest training cost.

    Costs within floating-point tolerance are treated as ties, so reruns select the same initialisation.
    """
    k_means = partial(
        KMeans,
        k=n_clusters,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
        predictionCol="cluster_no",
    )
    fits = (
        partial(k_means(initMode=mode, seed=seed + i).fit, features)
        for i, mode in enumerate(KMEANS_INIT_MODES)
    )
    models = run_concurrently(features.sparkSession, *fits)
    if any(model.summary.numIter >= MAX_ITERATIONS for model in models):
        raise ArithmeticError(
            f"The load shapes did not settle into clusters within {MAX_ITERATIONS} iterations"
        )
    lowest_cost = min(model.summary.trainingCost for model in models)
    return next(
        model
        for model in models
        if math.isclose(model.summary.trainingCost, lowest_cost, abs_tol=1e-12)
    )
