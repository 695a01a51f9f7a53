import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, rand

from meterworks.fraud import anomalies, drop_rule, folds, metrics
from meterworks.fraud.features import meter_profiles
from meterworks.runtime import run_concurrently, create_small_dataframe
from meterworks.schemas import FRAUD_CASES, READINGS
from tests.helpers import (
    LARGE_DATA_CONF,
    day,
    frame,
    roc_auc,
    settings,
    collect_sorted_tuples,
)


def make_readings_df(spark, **kwh_by_meter):
    rows = [
        (meter_id, day(2 * n), kwh, None)
        for meter_id, history in kwh_by_meter.items()
        for n, kwh in enumerate(history)
    ]
    return frame(spark, READINGS, rows)


def make_scores_df(spark, *score_label_pairs):
    rows = [
        (f"M{n}", label, score) for n, (score, label) in enumerate(score_label_pairs)
    ]
    return create_small_dataframe(
        spark, rows, "meter_id string, is_fraud int, fraud_score double"
    )


def test_drop_ratio_uses_row_based_windows_at_start_and_end_of_history(spark):
    readings_df = make_readings_df(
        spark,
        fall=[10] * 90 + [99] + [4] * 90,
        short=[0.1, 0.7] * 30,
        idle=[0] * 90 + [4] * 90,
        mute=[None] * 90 + [4],
    )
    ratios = dict(
        collect_sorted_tuples(meter_profiles(readings_df), "meter_id", "drop_ratio")
    )
    assert ratios == {"fall": 0.4, "short": 1, "idle": None, "mute": None}


def test_alert_requires_drop_ratio_below_half_and_180_readings(spark):
    readings_df = make_readings_df(
        spark, half=[0.2] * 90 + [0.1] * 95 + [0.09, 9], young=[9] * 89 + [0] * 90
    )
    cases_df = frame(
        spark, FRAUD_CASES, [("half", day(n), None, None) for n in (380, 900)]
    )
    assert collect_sorted_tuples(
        drop_rule.find_early_alerts(readings_df, cases_df),
        "meter_id",
        "alert_on",
        "lead_days",
    ) == [("half", day(370), 10)]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.8, 1), (0.4, 0), (0.35, 1), (0.1, 0)], (0.75, pytest.approx(5 / 6), 0.5)),
        ([(0.5, 0), (0.5, 0), (0.5, 1), (0.5, 0)], (0.5, 0.25, 0)),
        ([(0.9, 1), (0.1, 1)], (None, 1, 1)),
        ([(0.9, 0)], (None, None, None)),
    ],
)
def test_ranking_metrics(spark, pairs, expected):
    assert (
        metrics.ranking_metrics(make_scores_df(spark, *pairs), inspections=[2]).first()[
            2:
        ]
        == expected
    )


def test_score_equal_to_threshold_is_flagged(spark):
    sweep_df = metrics.sweep_thresholds(
        make_scores_df(spark, (0.8, 1), (0.4, 0), (0.35, 1), (0.1, 0)), [0.4, 0.9]
    )
    assert collect_sorted_tuples(sweep_df) == [
        (Decimal("0.4"), 4, 2, 2, 1, 0.5, 0.5),
        (Decimal("0.9"), 4, 2, 0, 0, 0, 0),
    ]


def test_folds_are_stratified_shuffled_and_independent_of_input_order(spark):
    labelled_df = spark.range(110).select(
        format_string("M%03d", "id"), (col("id") < 3).cast("int")
    )
    labelled_df = labelled_df.toDF("meter_id", "is_fraud")
    fold_assignments = collect_sorted_tuples(folds.assign_stratified_folds(labelled_df))
    fold_sizes = Counter(row[1:] for row in fold_assignments)
    assert [[fold_sizes[label, fold] for fold in range(5)] for label in (0, 1)] == [
        [22, 22, 21, 21, 21],
        [1, 1, 1, 0, 0],
    ]
    assert [row[2] for row in fold_assignments[3:]] != [n % 5 for n in range(107)]
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_tuples(
                folds.assign_stratified_folds(labelled_df.orderBy(rand(1)))
            )
            == fold_assignments
        )


def test_pooled_baseline_weights_folds_by_meter_count(spark):
    labels_by_fold = {0: [1, 1, 1], 1: [1, 0], 2: [0]}
    folds_df = create_small_dataframe(
        spark,
        [(fold, label) for fold, labels in labels_by_fold.items() for label in labels],
        "fold_no int, is_fraud int",
    )
    assert collect_sorted_tuples(
        folds.majority_baseline(folds_df), "fold_no", "predicted_label"
    ) == [(0, 0), (1, 1), (2, 1)]
    assert folds.pool_baseline_metrics(
        folds.majority_baseline(folds_df)
    ).first() == pytest.approx((1 / 6, 1 / 4))


def test_unsupervised_anomaly_scores_detect_fraud(meter_features, outputs):
    exported_df = anomalies.export_anomalies(meter_features, outputs)
    passthrough_columns = exported_df.columns[:-1]
    assert collect_sorted_tuples(
        exported_df, *passthrough_columns
    ) == collect_sorted_tuples(meter_features, *passthrough_columns)

    scores = exported_df.toPandas()
    reported_metrics = json.loads(
        Path(outputs.path("reports/anomaly_scores.json")).read_text()
    )
    assert [row["model_name"] for row in reported_metrics] == ["isolation", "rule"]
    assert reported_metrics[0]["roc_auc"] == pytest.approx(
        roc_auc(scores.is_fraud, scores.anomaly_score)
    )
    assert reported_metrics[0]["roc_auc"] > 0.75
