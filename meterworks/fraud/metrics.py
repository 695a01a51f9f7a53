"""Exact ranking metrics for any DataFrame with ``meter_id``, ``is_fraud`` and ``fraud_score`` columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from meterworks.operators.joins import union_all
from meterworks.operators.running import running_sums
from meterworks.runtime import run_concurrently

# Inspection counts the anti-fraud team can afford, and candidate score thresholds for flagging a meter.
INSPECTION_BUDGETS = (24, 50, 70, 100)
THRESHOLDS = (0.5, 0.4, 0.3, 0.2)


def fraud_score_order() -> list[Column]:
    """Return the sort order for all rankings: descending score, with meter id as a deterministic tie-breaker."""
    return [col("fraud_score").desc(), col("meter_id")]


def rank_by_fraud_score(scored: DataFrame) -> DataFrame:
    """Add a one-based ``rank_no``, the cumulative fraud count ``hits`` and the ``recall`` at each rank."""
    ranked = running_sums(
        scored, fraud_score_order(), {"rank_no": lit(1), "hits": col("is_fraud")}
    )
    return ranked.select(
        *scored.columns,
        "rank_no",
        "hits",
        try_divide("hits", "total_hits").alias("recall"),
    )


def ranking_metrics(
    scored: DataFrame, inspections: Sequence[int] = INSPECTION_BUDGETS
) -> DataFrame:
    """Return one row with ``n_meters``, ``n_frauds``, ``roc_auc``, ``average_precision`` and each ``recall_at_<n>``.

    Tied scores get half credit in ROC AUC and share one threshold in average precision. No binning or
    interpolation is applied. A metric is null if a class it requires is missing.
    """
    counts_by_score = (
        rank_by_fraud_score(scored.select("meter_id", "is_fraud", "fraud_score"))
        .groupBy("fraud_score")
        .agg(
            count("*").alias("meters"),
            F.sum("is_fraud").alias("frauds"),
            F.max("rank_no").alias("meters_so_far"),
            F.max("hits").alias("frauds_so_far"),
            *(
                count_if((col("rank_no") <= n) & (col("is_fraud") == 1)).alias(
                    f"top_{n}"
                )
                for n in inspections
            ),
        )
    )
    positives = col("frauds").cast("double")
    cumulative_positives = col("frauds_so_far")
    negatives = col("meters") - positives
    concordant_pairs = F.sum(negatives * (cumulative_positives - positives / 2))
    precision = cumulative_positives / col("meters_so_far")
    return counts_by_score.agg(
        zeroifnull(F.sum("meters")).alias("n_meters"),
        zeroifnull(F.sum("frauds")).alias("n_frauds"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
        *(
            try_divide(F.sum(f"top_{n}"), F.sum(positives)).alias(f"recall_at_{n}")
            for n in inspections
        ),
    )


def compare(
    scores: Mapping[str, DataFrame], inspections: Sequence[int] = INSPECTION_BUDGETS
) -> DataFrame:
    """Compute ranking metrics for each model's scores, returning one row per ``model_name``."""
    spark = next(iter(scores.values())).sparkSession
    metric_dfs = run_concurrently(
        spark,
        *(partial(ranking_metrics, scored, inspections) for scored in scores.values()),
    )
    return union_all(
        df.select(lit(name).alias("model_name"), "*")
        for name, df in zip(scores, metric_dfs, strict=True)
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the flagged count, true positives, precision and recall (0 if undefined) at each inclusive threshold."""
    is_fraud = col("is_fraud") == 1

    def evaluate_threshold(threshold: float) -> Column:
        is_flagged = col("fraud_score") >= threshold
        true_positives = count_if(is_flagged & is_fraud)
        return struct(
            lit(Decimal(str(threshold))).cast("decimal(3,2)").alias("threshold"),
            count("*").alias("n_meters"),
            count_if(is_fraud).alias("n_frauds"),
            count_if(is_flagged).alias("n_flagged"),
            true_positives.alias("n_hits"),
            zeroifnull(try_divide(true_positives, count_if(is_flagged))).alias(
                "flag_precision"
            ),
            zeroifnull(try_divide(true_positives, count_if(is_fraud))).alias(
                "flag_recall"
            ),
        )

    return scored.agg(
        array(*map(evaluate_threshold, thresholds)).alias("outcomes")
    ).select(inline("outcomes"))
