"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-``key`` aggregates back to ``df`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. By default the final aggregation
    would run in the join stage, so the rebalance hint forces another shuffle of the small aggregate.
    """
    return df.join(totals.hint("rebalance"), key, how)
