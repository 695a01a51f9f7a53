"""Forecasting queries over the store in ``data_dir``. Output files are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.forecast import evaluation, features
from meterworks.reports.analytic import analytic_view
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide daily demand with calendar, lag and weather features."""
    return _load_daily_features(spark, data_dir)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's forecast and actual demand for the test period."""
    return evaluation.export_forecast(
        _load_daily_features(spark, data_dir), Outputs.scratch(spark)
    )


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest forecast and actual demand for the test period."""
    return evaluation.export_forecast(
        _load_daily_features(spark, data_dir), Outputs.scratch(spark), model="forest"
    ).drop("mean_temp")


def forecast_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient-boosted tree forecast and actual demand for the test period."""
    return evaluation.export_forecast(
        _load_daily_features(spark, data_dir), Outputs.scratch(spark), model="boosted"
    ).drop("mean_temp")


def forecast_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-set error metrics for the previous-day and same-day-last-week baselines."""
    _, test = features.chronological_split(_load_daily_features(spark, data_dir))
    return evaluation.compute_forecast_errors(evaluation.build_naive_forecasts(test))


def forecast_weather_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's error metrics with and without weather features."""
    return evaluation.run_weather_ablation(_load_daily_features(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test-set error metrics for the three models and the two naive baselines."""
    return evaluation.compare_models(_load_daily_features(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly error metrics from an expanding-window backtest of the linear model."""
    return evaluation.backtest(_load_daily_features(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual demand for the test period, using one linear model per zone."""
    return evaluation.forecast_by_zone(
        _load_daily_features(spark, data_dir, "zone_name")
    )


def _load_daily_features(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return features.build_forecast_features(
        features.build_demand_series(
            analytic_view(Store(spark, data_dir)), *group_cols
        ),
        *group_cols
    )
