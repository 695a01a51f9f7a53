"""Fraud jobs that read the store and known fraud cases from a data directory. Outputs go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.fraud import (
    anomalies,
    drop_rule,
    features,
    folds,
    logistic,
    metrics,
    suspects,
)
from meterworks.runtime import checkpoint
from meterworks.schemas import FRAUD_CASES, METERS, READINGS
from meterworks.sources.inputs import read_input
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each meter's profile, ratios and label to CSV and read the result back."""
    return features.export_features(
        Store(spark, data_dir),
        _read_fraud_cases(spark, data_dir),
        Outputs.scratch(spark),
    )


def fraud_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature medians of known frauds and normal meters."""
    return features.compute_feature_medians(_load_features(spark, data_dir))


def fraud_rule_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters by drop rule score, with the cumulative fraud count at each rank."""
    ranked = metrics.rank_by_fraud_score(
        drop_rule.score_drop_rule(_load_features(spark, data_dir))
    )
    return ranked.withColumnRenamed("fraud_score", "rule_score")


def fraud_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop rule's ranking metrics, one per row."""
    rule_metrics = metrics.ranking_metrics(
        drop_rule.score_drop_rule(_load_features(spark, data_dir))
    )
    return rule_metrics.drop("n_meters", "n_frauds").unpivot(
        [], None, "metric", "figure"
    )


def fraud_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the drop rule would first have flagged each meter."""
    return drop_rule.find_early_alerts(
        Store(spark, data_dir).read(READINGS), _read_fraud_cases(spark, data_dir)
    )


def fraud_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's label and cross-validation fold."""
    store = Store(spark, data_dir)
    return folds.assign_stratified_folds(
        folds.label_meters(
            store.read(READINGS), store.read(METERS), _read_fraud_cases(spark, data_dir)
        )
    )


def fraud_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for the majority-class baseline and report the pooled metrics."""
    fold_metrics = checkpoint(
        folds.majority_baseline(fraud_stratified_folds(spark, data_dir))
    )
    Outputs.scratch(spark).report(
        "majority_baseline", folds.pool_baseline_metrics(fold_metrics)
    )
    return fold_metrics


def fraud_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each meter's anomaly score to CSV and read the result back."""
    return anomalies.export_anomalies(
        _load_features(spark, data_dir), Outputs.scratch(spark)
    )


def fraud_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all meters and return its coefficients."""
    return logistic.fit_logistic_coefficients(_load_features(spark, data_dir))


def _read_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, FRAUD_CASES)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_labelled_features(
        Store(spark, data_dir), _read_fraud_cases(spark, data_dir)
    )
