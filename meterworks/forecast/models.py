"""Demand forecasting models: the published linear regression and two tree-ensemble challengers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from meterworks.domain import SEED
from meterworks.forecast.features import FEATURES
from meterworks.operators import forests
from meterworks.operators.ensembles import BoostedRegressor, ForestRegressor
from meterworks.sources.registry import Model

BOOSTING_ITERATIONS = 100
LEARNING_RATE = 0.1


def fit_linear(training: DataFrame, features: Sequence[str] = FEATURES) -> Model:
    """Fit an ordinary least squares model with an intercept.

    ``maxIter`` and ``tol`` apply only if the normal equations are singular and MLlib falls back to an iterative solver.
    """
    return _fit(
        LinearRegression(solver="normal", regParam=0.0, maxIter=1000, tol=1e-14),
        training,
        features,
    )


def with_forecast(df: DataFrame, model: Model) -> DataFrame:
    """Add ``forecast_mwh``, which is null if any feature is null. Return no rows if the model is untrained."""
    model.check_input(df)
    if model.pipeline is None:
        return _empty_forecast(df)
    has_all_features = sum(map(col, model.features)).isNotNull()
    forecast = when(has_all_features, col("forecast_mwh")).alias("forecast_mwh")
    return model.pipeline.transform(df).select(*df.columns, forecast)


def linear_forecast(
    training: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a linear model on ``training`` and return ``test`` with ``forecast_mwh`` added."""
    return with_forecast(test, fit_linear(training, features))


def fit_boosted(
    training: DataFrame,
    iterations: int = BOOSTING_ITERATIONS,
    learning_rate: float = LEARNING_RATE,
) -> Model:
    """Fit gradient-boosted trees with at most 32 leaves per tree and at least 20 rows per leaf.

    The first tree gives the initial prediction. Each later tree adds ``learning_rate`` times its leaf's mean residual.
    """
    # Halve the step size because MLlib fits each tree to the squared-error gradient, which is twice the residual.
    estimator = BoostedRegressor(
        maxIter=iterations,
        stepSize=learning_rate / 2,
        maxDepth=5,
        minInstancesPerNode=20,
        maxBins=255,
        seed=SEED,
    )
    return _fit(estimator, training, FEATURES)


def boosted_forecast(training: DataFrame, test: DataFrame) -> DataFrame:
    """Fit gradient-boosted trees on ``training`` and return ``test`` with ``forecast_mwh`` added."""
    return with_forecast(test, fit_boosted(training))


def forest_forecast(
    training: DataFrame, test: DataFrame, n_trees: int = forests.N_TREES
) -> DataFrame:
    """Fit a random forest that considers all features at each split and return ``test`` with ``forecast_mwh`` added."""
    if training.isEmpty():
        return _empty_forecast(test)
    estimator = ForestRegressor(
        labelCol="mwh", numTrees=n_trees, featureSubsetStrategy="all", seed=SEED
    )
    forest = forests.fit_forest(estimator, training, "read_on", FEATURES)
    return forests.with_forest_prediction(test, forest, "forecast_mwh")


def _fit(
    estimator: LinearRegression | BoostedRegressor,
    training: DataFrame,
    features: Sequence[str],
) -> Model:
    n_days = training.count()
    if not n_days:
        return Model(features, None, 0)
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )
    pipeline = Pipeline(
        stages=[
            assembler,
            estimator.setParams(labelCol="mwh", predictionCol="forecast_mwh"),
        ]
    )
    return Model(features, pipeline.fit(training), n_days)


def _empty_forecast(df: DataFrame) -> DataFrame:
    return df.filter(lit(False)).withColumn("forecast_mwh", lit(None).cast("double"))
