"""Daily consumption statistics: distribution, seasonality and thermal sensitivity.

Most reports take the output of ``aggregate_daily_totals``, so they can share a single scan of the readings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, percentile_approx, when

from meterworks.domain import HEATING_TYPES, RESIDENTIAL
from meterworks.functions.calendar import month_label, season
from meterworks.functions.energy import to_mwh
from meterworks.functions.stats import correlation, mean, safe_divide, regression_slope
from meterworks.operators.groupings import aggregate_grouping_sets
from meterworks.operators.joins import union_all
from meterworks.operators.medians import grouped_medians
from meterworks.reports.analytic import ZONE_DAY_KEY, with_weather

# Minimum number of days required to report a correlation or regression.
MIN_DAYS = 11

QUANTILES = {"p10_kwh": 0.1, "p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
QUANTILE_RANK_ERROR = 0.0005

_DAILY_WEATHER_COLUMNS = (*ZONE_DAY_KEY, "temp_mean", "hdd")


def filter_non_null_kwh(readings: DataFrame) -> DataFrame:
    """Return the readings with non-null kWh, on which all statistics are based."""
    return readings.filter(col("kwh").isNotNull())


def aggregate_daily_totals(analytic: DataFrame, *dimensions: str) -> DataFrame:
    """Count non-null readings and sum ``kwh`` per zone, day and ``dimensions``, keeping the weather columns."""
    return (
        filter_non_null_kwh(analytic)
        .groupBy(*_DAILY_WEATHER_COLUMNS, *dimensions)
        .agg(*_energy_agg_exprs())
    )


def aggregate_daily_and_grouped_totals(
    analytic: DataFrame, dimensions: Sequence[str], group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute daily totals and totals by ``group_cols`` in one pass. The latter keep groups with only null kWh."""
    daily_totals, grouped_totals = aggregate_grouping_sets(
        analytic,
        [[*_DAILY_WEATHER_COLUMNS, *dimensions], group_cols],
        *_energy_agg_exprs()
    )
    return filter_non_null_kwh(daily_totals), grouped_totals


def compute_daily_demand(daily_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return daily demand in MWh, with weather averaged across zones and weighted by reading count."""
    return daily_totals.groupBy(*group_cols, "read_on").agg(
        F.sum("n_readings").alias("n_readings"),
        to_mwh(F.sum("kwh")).alias("mwh"),
        _reading_weighted_mean("temp_mean").alias("mean_temp"),
        _reading_weighted_mean("hdd").alias("mean_hdd"),
        season("read_on").alias("season"),
    )


def compute_heating_correlation(
    daily_totals: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Correlate daily demand with heating degree days per known heating type. Requires totals by ``heating_type``."""
    daily_demand = compute_daily_demand(
        daily_totals.filter(col("heating_type").isin(*HEATING_TYPES)), "heating_type"
    )
    return (
        daily_demand.groupBy("heating_type")
        .agg(
            count("*").alias("n_days"),
            correlation(col("mwh"), col("mean_hdd")).alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def compute_monthly_consumption(daily_totals: DataFrame) -> DataFrame:
    """Return mean kWh per reading and total MWh for each calendar month, across all years."""
    return daily_totals.groupBy(month("read_on").alias("month_no")).agg(
        safe_divide(F.sum("kwh"), F.sum("n_readings")).alias("mean_kwh"),
        to_mwh(F.sum("kwh")).alias("mwh"),
    )


def compute_median_consumption(histogram: DataFrame) -> DataFrame:
    """Return the exact median kWh by usage type, by zone, and by weekday or weekend for residential meters.

    ``histogram`` holds ``n_readings`` per group and ``level_kwh``. The two-decimal energy type bounds its size.
    """
    day_type = when(col("is_weekend"), "weekend").otherwise("weekday")
    unpivoted_df = histogram.select(
        "level_kwh",
        "n_readings",
        col("usage_type").alias("usage_median"),
        col("zone_name").alias("zone_median"),
        when(col("usage_type") == RESIDENTIAL, day_type).alias("weekend_median"),
    ).unpivot(["level_kwh", "n_readings"], None, "section", "label")
    return grouped_medians(
        unpivoted_df.dropna(subset="label"),
        ["section", "label"],
        "level_kwh",
        weight="n_readings",
    )


def compute_descriptive_stats(analytic: DataFrame) -> DataFrame:
    """Return seasonality, heating correlation and three median breakdowns as ``section``, ``label`` and ``figure``."""

    def build_section(
        name: str, df: DataFrame, label_col: Column | str, value_col: str
    ) -> DataFrame:
        return df.select(lit(name), label_col, value_col).toDF(
            "section", "label", "figure"
        )

    readings = filter_non_null_kwh(analytic).withColumn("level_kwh", col("kwh"))
    histogram_cols = ["usage_type", "zone_name", "is_weekend", "level_kwh"]
    daily_totals, histogram = aggregate_daily_and_grouped_totals(
        readings, ["heating_type"], histogram_cols
    )
    return union_all(
        [
            build_section(
                "seasonality",
                compute_monthly_consumption(daily_totals),
                month_label("month_no"),
                "mean_kwh",
            ),
            build_section(
                "cold_effect",
                compute_heating_correlation(daily_totals),
                "heating_type",
                "correlation",
            ),
            compute_median_consumption(histogram).withColumnRenamed("median", "figure"),
        ]
    )


def estimate_consumption_quantiles(
    analytic: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of daily kWh per zone and usage type in a single pass, using mergeable sketches."""
    approx_quantiles = percentile_approx(
        col("kwh").cast("double"),
        list(quantiles.values()),
        round(1 / QUANTILE_RANK_ERROR),
    )
    grouped_readings = filter_non_null_kwh(analytic).groupBy("zone_name", "usage_type")
    return grouped_readings.agg(
        count("*").alias("n_readings"),
        *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles))
    )


def compute_thermal_sensitivity(
    readings: DataFrame, weather: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Fit ``kwh = base_kwh + kwh_per_hdd * hdd`` per meter by least squares and report the correlation."""
    kwh, hdd = col("kwh"), col("hdd")
    return (
        with_weather(filter_non_null_kwh(readings), weather.filter(hdd.isNotNull()))
        .groupBy("meter_id")
        .agg(
            count("*").alias("n_days"),
            (mean(kwh) - regression_slope(kwh, hdd) * mean(hdd)).alias("base_kwh"),
            regression_slope(kwh, hdd).alias("kwh_per_hdd"),
            correlation(kwh, hdd).alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def compute_climate_benchmark(analytic: DataFrame) -> DataFrame:
    """Return residential consumption per zone, with ``normalised_kwh`` adjusted to the mean HDD across all zones."""
    kwh, hdd = col("kwh"), col("hdd")
    residential_readings = filter_non_null_kwh(analytic).filter(
        (col("usage_type") == RESIDENTIAL) & hdd.isNotNull()
    )
    zone_stats = residential_readings.groupBy("zone_name").agg(
        count("*").alias("n_readings"),
        mean(kwh).alias("mean_kwh"),
        mean(hdd).alias("mean_hdd"),
        regression_slope(kwh, hdd).alias("kwh_per_hdd"),
        F.sum(hdd).alias("total_hdd"),
    )
    global_window = Window.partitionBy()
    global_mean_hdd = safe_divide(
        F.sum("total_hdd").over(global_window), F.sum("n_readings").over(global_window)
    )
    normalised_kwh = col("mean_kwh") + col("kwh_per_hdd") * (
        global_mean_hdd - col("mean_hdd")
    )
    return zone_stats.withColumn("normalised_kwh", normalised_kwh).drop("total_hdd")


def _energy_agg_exprs() -> tuple[Column, Column]:
    return count("kwh").alias("n_readings"), F.sum("kwh").alias("kwh")


def _reading_weighted_mean(value_col: str) -> Column:
    value = col(value_col)
    weight = col("n_readings")
    return safe_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
