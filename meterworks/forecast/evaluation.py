"""Forecast evaluation on held-out data.

All evaluation is one step ahead: each day is predicted from its actual lag values and observed weather.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from meterworks.forecast import models
from meterworks.forecast.features import (
    CALENDAR_AND_LAG_FEATURES,
    TRAIN_TEST_CUTOFF,
    FEATURES,
    chronological_split,
)
from meterworks.functions.calendar import month_start
from meterworks.operators.joins import union_all
from meterworks.operators.least_squares import fit_linear_models, linear_prediction
from meterworks.runtime import checkpoint, run_concurrently
from meterworks.sources.outputs import Outputs

FORECASTERS = {
    "linear": models.linear_forecast,
    "forest": models.forest_forecast,
    "boosted": models.boosted_forecast,
}
FORECAST_OUTPUT = "demand_forecast"
FIRST_BACKTEST_MONTH = date(2025, 1, 1)
MIN_TRAINING_DAYS = 30


def build_naive_forecasts(test: DataFrame) -> dict[str, DataFrame]:
    """Return the naive (previous day) and seasonal naive (same day last week) baseline forecasts."""
    lag_cols = {"yesterday": "lag1", "last_week": "lag7"}
    return {
        name: test.withColumn("forecast_mwh", col(lag_col))
        for name, lag_col in lag_cols.items()
    }


def compute_forecast_errors(forecasts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``model_name`` with ``mae`` and ``rmse`` (in MWh) and ``mape_pct``.

    Zero-demand days are excluded from MAPE and counted in ``n_zero_days``.
    """
    return union_all(
        forecast_df.agg(
            lit(name).alias("model_name"),
            count("*").alias("n_days"),
            count_if(col("mwh") == 0).alias("n_zero_days"),
            *_error_metrics(),
        )
        for name, forecast_df in forecasts.items()
    )


def export_forecast(
    daily_df: DataFrame,
    outputs: Outputs,
    cutoff: date = TRAIN_TEST_CUTOFF,
    model: str = "linear",
) -> DataFrame:
    """Write forecast and actual demand for the test period to CSV and return the saved data.

    ``model`` is a key of ``FORECASTERS``. Also report the train/test sizes and the error metrics of the
    model and the naive baselines.
    """
    training, test = chronological_split(daily_df, cutoff)
    forecast_df = checkpoint(
        FORECASTERS[model](training, test).select(
            "read_on", "mwh", "forecast_mwh", "mean_temp"
        )
    )
    output_name = FORECAST_OUTPUT if model == "linear" else f"{FORECAST_OUTPUT}_{model}"
    outputs.report(
        output_name,
        _with_split_sizes(
            compute_forecast_errors(
                {model: forecast_df, **build_naive_forecasts(test)}
            ),
            training,
        ),
    )
    return outputs.save_csv(output_name, forecast_df)


def run_weather_ablation(
    daily_df: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Evaluate the linear model with and without temperature and degree-day features on the same split."""
    training, test = chronological_split(daily_df, cutoff)
    feature_sets = {
        "without_weather": CALENDAR_AND_LAG_FEATURES,
        "with_weather": FEATURES,
    }
    forecasts = {
        name: models.linear_forecast(training, test, features)
        for name, features in feature_sets.items()
    }
    return _with_split_sizes(compute_forecast_errors(forecasts), training)


def compare_models(daily_df: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF) -> DataFrame:
    """Return error metrics for all models and both naive baselines on the same test set."""
    training, test = chronological_split(daily_df, cutoff)
    forecasts = run_concurrently(
        daily_df.sparkSession,
        *(partial(forecaster, training, test) for forecaster in FORECASTERS.values()),
    )
    return _with_split_sizes(
        compute_forecast_errors(
            dict(zip(FORECASTERS, forecasts, strict=True)) | build_naive_forecasts(test)
        ),
        training,
    )


def backtest(
    daily_df: DataFrame, first_month: date = FIRST_BACKTEST_MONTH
) -> DataFrame:
    """Run a monthly expanding-window backtest of the linear model against the seasonal naive baseline.

    Each day is exploded into one training row per later test month, so all months are fitted in a single stage.
    """
    daily_df = daily_df.withColumn("month_start", month_start("read_on"))
    test_month = when(col("month_start") >= first_month, col("month_start"))
    future_window = Window.orderBy(unix_date("month_start").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_test_months_df = daily_df.withColumn(
        "later_months", collect_set(test_month).over(future_window)
    )
    training = with_test_months_df.withColumn("month_start", explode("later_months"))
    return (
        _forecast_by_group("month_start", training, daily_df)
        .groupBy("month_start", "n_train")
        .agg(
            count("*").alias("n_test"),
            *_error_metrics(),
            _mape_pct("lag7").alias("baseline_mape_pct"),
        )
    )


def forecast_by_zone(
    zone_daily_df: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast the test period with one linear model per zone, skipping zones with too little training data."""
    forecast_df = _forecast_by_group(
        "zone_name", *chronological_split(zone_daily_df, cutoff)
    )
    return forecast_df.select("zone_name", "read_on", "mwh", "forecast_mwh")


def _forecast_by_group(
    group_col: str, training: DataFrame, test: DataFrame
) -> DataFrame:
    models_df = fit_linear_models(training, group_col, FEATURES, "mwh").filter(
        col("n_train") >= MIN_TRAINING_DAYS
    )
    return test.join(models_df, group_col).withColumn(
        "forecast_mwh", linear_prediction(FEATURES)
    )


def _with_split_sizes(metrics_df: DataFrame, training: DataFrame) -> DataFrame:
    n_train = lit(training.count()).cast("bigint").alias("n_train")
    return metrics_df.select(
        "model_name", n_train, col("n_days").alias("n_test"), "mae", "rmse", "mape_pct"
    )


def _error_metrics() -> list[Column]:
    error = col("forecast_mwh") - col("mwh")
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        _mape_pct("forecast_mwh").alias("mape_pct"),
    ]


def _mape_pct(forecast_col: str) -> Column:
    return 100 * avg(F.abs(try_divide(col(forecast_col) - col("mwh"), "mwh")))
