"""Fit many small linear regression models in parallel, one per group."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def fit_linear_models(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit ordinary least squares per group, returning ``group_col``, ``n_train``, ``intercept`` and ``weights``.

    Each group is fitted in a single task, so pre-aggregate to a size that does not grow with the data,
    such as one row per day. Underdetermined fits use the minimum-norm weights.
    """
    feature_cols = list(feature_cols)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[feature_cols].to_numpy(float)
        y = pdf[target_col].to_numpy(float)
        x_mean, y_mean = x.mean(axis=0), y.mean()
        weights = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=None)[0]
        return pd.DataFrame(
            [(pdf[group_col].iloc[0], len(pdf), y_mean - x_mean @ weights, weights)]
        )

    group_type = df.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, n_train bigint, intercept double, weights array<double>"
    return (
        df.select(group_col, *feature_cols, target_col)
        .groupBy(group_col)
        .applyInPandas(fit_group, schema)
    )


def linear_prediction(feature_cols: Sequence[str]) -> Column:
    """Return the prediction expression for rows joined to the output of ``fit_linear_models``."""
    return sum(
        (col(name) * col("weights")[i] for i, name in enumerate(feature_cols)),
        col("intercept"),
    )
