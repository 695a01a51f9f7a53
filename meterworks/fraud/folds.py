"""Stratified cross-validation folds and a majority-class baseline, which shows why accuracy misleads on rare classes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when, xxhash64

from meterworks.domain import SEED
from meterworks.fraud.features import with_fraud_label
from meterworks.operators.running import with_row_number

N_FOLDS = 5


def label_meters(readings: DataFrame, meters: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the ``meter_id`` and ``is_fraud`` columns of the feature table without computing the features."""
    meters_with_readings = readings.select("meter_id").distinct()
    return with_fraud_label(
        meters_with_readings.join(meters, "meter_id", "left_semi"), cases
    )


def assign_stratified_folds(
    labelled: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold_no`` by shuffling each class and assigning its rows round-robin.

    Per-class fold sizes differ by at most one. Rows are shuffled by a hash of the meter id, so the assignment
    does not depend on input order or partitioning.
    """
    hashed = labelled.withColumn("_lot", xxhash64(lit(seed), "meter_id"))
    numbered = with_row_number(
        hashed, ["_lot", "meter_id"], "_position", by=["is_fraud"]
    )
    return numbered.select(
        *labelled.columns,
        ((col("_position") - 1) % n_folds).cast("int").alias("fold_no")
    )


def majority_baseline(fold_assignments: DataFrame) -> DataFrame:
    """Compute per-fold accuracy and recall when predicting the other folds' majority class (0 on a tie)."""
    folds = fold_assignments.groupBy("fold_no").agg(
        count("*").alias("n_meters"), F.sum("is_fraud").alias("n_frauds")
    )
    n_meters = col("n_meters")
    n_frauds = col("n_frauds")
    label = col("predicted_label")
    n_train_meters, n_train_frauds = (
        F.sum(n).over(Window.partitionBy()) - n for n in (n_meters, n_frauds)
    )
    return folds.withColumn(
        "predicted_label", (2 * n_train_frauds > n_train_meters).cast("int")
    ).withColumns(
        {
            "accuracy": when(label == 1, n_frauds).otherwise(n_meters - n_frauds)
            / n_meters,
            "recall": when(n_frauds > 0, label.cast("double")),
        }
    )


def pool_baseline_metrics(fold_metrics: DataFrame) -> DataFrame:
    """Pool the per-fold accuracy and recall from ``majority_baseline`` into a single row."""
    return fold_metrics.agg(
        try_divide(F.sum(col("accuracy") * col("n_meters")), F.sum("n_meters")).alias(
            "accuracy"
        ),
        try_divide(F.sum(col("recall") * col("n_frauds")), F.sum("n_frauds")).alias(
            "recall"
        ),
    )
