"""Daily demand time series and the calendar, lag and weather features used for forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lag, month, weekday

from meterworks.functions.calendar import is_weekend
from meterworks.functions.stats import mean
from meterworks.reports.consumption import compute_daily_demand, aggregate_daily_totals
from meterworks.runtime import checkpoint

CALENDAR_AND_LAG_FEATURES = (
    "month_no",
    "weekday_no",
    "is_weekend",
    "lag1",
    "lag7",
    "roll7",
)
WEATHER_FEATURES = ("mean_temp", "mean_hdd")
FEATURES = (*CALENDAR_AND_LAG_FEATURES, *WEATHER_FEATURES)

# Default start date of the held-out test period.
TRAIN_TEST_CUTOFF = date(2025, 7, 1)


def build_demand_series(analytic_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate daily ``mwh`` and weather network-wide, or per zone if grouped by ``zone_name``."""
    return compute_daily_demand(
        aggregate_daily_totals(analytic_df), *group_cols
    ).select(*group_cols, "read_on", "mwh", *WEATHER_FEATURES)


def build_forecast_features(demand_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add calendar and lag features, drop rows with missing features and checkpoint the result for reuse.

    Lags are row-based and are computed before the first week and days without weather data are dropped.
    """
    return checkpoint(
        demand_df.withColumns(_calendar_and_lag_columns(*group_cols)).dropna(
            subset=FEATURES
        )
    )


def build_next_day_features(demand_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Build features for the day after the last date in the network-wide demand series.

    That day has no readings to weight the zones by, so its weather features are unweighted means across
    zones, or null if no weather data is available.
    """
    next_day_df = demand_df.agg(date_add(F.max("read_on"), 1).alias("read_on")).dropna()
    daily_weather_df = weather.groupBy(col("observed_on").alias("read_on")).agg(
        mean("temp_mean").alias("mean_temp"), mean("hdd").alias("mean_hdd")
    )
    extended_df = demand_df.unionByName(
        next_day_df.join(daily_weather_df, "read_on", "left"), allowMissingColumns=True
    )
    return (
        extended_df.withColumns(_calendar_and_lag_columns())
        .filter(col("mwh").isNull())
        .drop("mwh")
    )


def chronological_split(
    daily_df: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before ``cutoff``) and a test set (on or after ``cutoff``)."""
    return daily_df.filter(col("read_on") < cutoff), daily_df.filter(
        col("read_on") >= cutoff
    )


def _calendar_and_lag_columns(*group_cols: str) -> dict[str, Column]:
    """Return the calendar and lag feature expressions, keyed by column name.

    Each window partition holds only one row per day, regardless of the number of underlying readings.
    """
    date_window = Window.partitionBy(*group_cols).orderBy("read_on")
    return {
        "month_no": month("read_on"),
        "weekday_no": weekday("read_on"),
        "is_weekend": is_weekend("read_on").cast("int"),
        "lag1": lag("mwh", 1).over(date_window),
        "lag7": lag("mwh", 7).over(date_window),
        "roll7": avg("mwh").over(date_window.rowsBetween(-7, -1)),
    }
