"""Unsupervised anomaly detection for meters."""

from pyspark.sql import DataFrame

from meterworks.fraud.drop_rule import score_drop_rule
from meterworks.fraud.metrics import compare
from meterworks.operators.isolation_forest import with_anomaly_score
from meterworks.operators.scaling import fill_missing, fill_values, z_scores
from meterworks.runtime import checkpoint
from meterworks.sources.outputs import Outputs

ANOMALIES_OUTPUT = "anomaly_scores"

# Exclude absolute consumption, which would make every large site look anomalous.
BEHAVIOUR_FEATURES = ("drop_ratio", "peer_ratio", "cv", "kwh_per_kva")


def score_isolation_forest(features_df: DataFrame) -> DataFrame:
    """Return each meter's label and Isolation Forest ``fraud_score``, computed on imputed, standardised features."""
    imputed_df = fill_missing(
        features_df.select("meter_id", "is_fraud", *BEHAVIOUR_FEATURES),
        fill_values(features_df, BEHAVIOUR_FEATURES),
    )
    scored_df = with_anomaly_score(
        imputed_df.withColumns(z_scores(imputed_df, BEHAVIOUR_FEATURES)),
        "meter_id",
        BEHAVIOUR_FEATURES,
    )
    return checkpoint(
        scored_df.drop(*BEHAVIOUR_FEATURES).withColumnRenamed(
            "anomaly_score", "fraud_score"
        )
    )


def export_anomalies(features_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Write each meter's ``anomaly_score`` to CSV and report ranking metrics against the drop rule baseline."""
    scored_df = score_isolation_forest(features_df)
    outputs.report(
        ANOMALIES_OUTPUT,
        compare({"isolation": scored_df, "rule": score_drop_rule(features_df)}),
    )
    indicators_df = features_df.select(
        "meter_id", "is_fraud", "drop_ratio", "peer_ratio"
    )
    anomaly_scores_df = scored_df.select(
        "meter_id", scored_df.fraud_score.alias("anomaly_score")
    )
    return outputs.save_csv(
        ANOMALIES_OUTPUT, indicators_df.join(anomaly_scores_df, "meter_id")
    )
