"""Class-balanced logistic regression. It underperforms the forest but has interpretable coefficients."""

from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp

from meterworks.fraud.training import INPUTS, Classes, filled_inputs, out_of_fold_scores
from meterworks.operators.scaling import z_scores
from meterworks.runtime import create_small_dataframe

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9


def fit_logistic_coefficients(features: DataFrame) -> DataFrame:
    """Return the intercept and the coefficient of each standardised input, or no rows if a class is missing."""
    imputed = filled_inputs(features)
    classes = Classes.of(imputed)
    terms = (
        _fit(imputed, z_scores(imputed, INPUTS), classes)
        if classes.only_score is None
        else {}
    )
    return create_small_dataframe(
        features.sparkSession, terms.items(), "term string, coefficient double"
    )


def score_logistic_regression(features_with_folds: DataFrame) -> DataFrame:
    """Compute out-of-fold fraud probabilities, standardising each fold using only its training rows."""

    def fit_fold(
        train_df: DataFrame, classes: Classes
    ) -> Callable[[DataFrame], DataFrame]:
        standardised = z_scores(train_df, INPUTS)
        terms = _fit(train_df, standardised, classes)
        log_odds = terms["intercept"] + sum(
            terms[name] * z for name, z in standardised.items()
        )
        return lambda df: df.withColumn("fraud_score", 1 / (1 + exp(-log_odds)))

    return out_of_fold_scores(features_with_folds, fit_fold)


def _fit(
    df: DataFrame, standardised: Mapping[str, Column], classes: Classes
) -> dict[str, float]:
    """Fit an L2-regularised model and return its intercept and coefficients.

    The objective is the sum of weighted losses plus half the sum of squared coefficients. MLlib averages the
    losses rather than summing them, so ``regParam`` is 1 over the row count.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / classes.n_meters,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    vector = array_to_vector(array(*standardised.values()))
    model = estimator.fit(
        df.select("is_fraud", classes.weight(), vector).toDF(
            "label", "weight", "features"
        )
    )
    coefficients = model.coefficients.toArray().tolist()
    return {
        "intercept": model.intercept,
        **dict(zip(standardised, coefficients, strict=True)),
    }
