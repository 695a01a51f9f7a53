"""Selection and export of suspect meters for the anti-fraud team to inspect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from meterworks.fraud.drop_rule import score_drop_rule
from meterworks.fraud.metrics import compare, fraud_score_order
from meterworks.sources.outputs import Outputs

SUSPECTS_OUTPUT = "fraud_suspects"
N_SUSPECTS = 50


def select_top_suspects(
    features: DataFrame, scored: DataFrame, n_suspects: int = N_SUSPECTS
) -> DataFrame:
    """Return the top-scoring meters in rank order with their unimputed ratios. Known frauds are not excluded."""
    ratios = features.select("meter_id", "drop_ratio", "peer_ratio")
    suspects = (
        scored.join(ratios, "meter_id").orderBy(*fraud_score_order()).limit(n_suspects)
    )
    rank_no = row_number().over(Window.orderBy(*fraud_score_order()))
    return suspects.select(
        rank_no.alias("rank_no"),
        "meter_id",
        "fraud_score",
        "is_fraud",
        "drop_ratio",
        "peer_ratio",
    )


def export_suspects(
    features: DataFrame,
    scored: DataFrame,
    outputs: Outputs,
    n_suspects: int = N_SUSPECTS,
) -> DataFrame:
    """Write the suspects to CSV and report ranking metrics for the forest's out-of-fold scores and the drop rule."""
    outputs.report(
        SUSPECTS_OUTPUT, compare({"forest": scored, "rule": score_drop_rule(features)})
    )
    return outputs.save_csv(
        SUSPECTS_OUTPUT, select_top_suspects(features, scored, n_suspects)
    )
