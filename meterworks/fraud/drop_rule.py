"""Rule-based fraud baseline: the larger a meter's drop in consumption, the higher its score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    min_by,
    nth_value,
    row_number,
    try_divide,
    zeroifnull,
)

from meterworks.fraud.features import EDGE_WINDOW_SIZE
from meterworks.functions.energy import to_hundredths

ALERT_THRESHOLD = 0.5


def score_drop_rule(features_df: DataFrame) -> DataFrame:
    """Return each meter's label and negated drop ratio as ``fraud_score``. A null ratio defaults to 1 (no change)."""
    return features_df.select(
        "meter_id",
        "is_fraud",
        (0.0 - coalesce("drop_ratio", lit(1.0))).alias("fraud_score"),
    )


def find_early_alerts(
    readings: DataFrame,
    fraud_cases: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    window_size: int = EDGE_WINDOW_SIZE,
) -> DataFrame:
    """Find the first date on which each meter's running drop ratio fell below ``threshold``.

    Evaluation starts once the early and late windows no longer overlap, and never looks ahead to later readings.
    ``lead_days`` is the number of days from the alert to the meter's first recorded fraud detection.
    """
    date_window = Window.partitionBy("meter_id").orderBy("read_on")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals_df = readings.select(
        "meter_id",
        "read_on",
        row_number().over(date_window).alias("position"),
        zeroifnull(F.sum(to_hundredths(col("kwh"))).over(running_window)).alias(
            "total"
        ),
        count("kwh").over(running_window).alias("count"),
    )
    # Derive both edge windows from running totals so the cost per row is independent of the window size.
    edge_totals_df = running_totals_df.select(
        "*",
        *(
            (col(c) - lag(c, window_size).over(date_window)).alias(f"late_{c}")
            for c in ("total", "count")
        ),
        *(
            nth_value(c, window_size).over(running_window).alias(f"early_{c}")
            for c in ("total", "count")
        ),
    )
    drop_ratio = try_divide(
        col("late_total") * col("early_count"), col("early_total") * col("late_count")
    )
    alerts = (
        edge_totals_df.filter(
            (col("position") >= 2 * window_size) & (drop_ratio < threshold)
        )
        .groupBy("meter_id")
        .agg(
            F.min("read_on").alias("alert_on"),
            min_by(drop_ratio, "read_on").alias("drop_ratio"),
        )
    )
    detections = fraud_cases.groupBy("meter_id").agg(
        F.min("detected_on").alias("detected_on")
    )
    return alerts.join(detections, "meter_id", "left").withColumn(
        "lead_days", datediff("detected_on", "alert_on")
    )
