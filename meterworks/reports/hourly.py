"""Hourly reading reports. Each aggregates before joining to limit skew from meters that send many readings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, min_by, struct, when

from meterworks.functions.calendar import hour_start
from meterworks.functions.stats import safe_divide
from meterworks.runtime import broadcast_if_small, disable_broadcast
from meterworks.schemas import METERS, READINGS, TOTAL_HOURLY_KWH
from meterworks.sources.parquet import month_partition_filter, get_distinct_months
from meterworks.sources.store import Store

# Maximum difference in kWh attributable to rounding 24 hourly values and one daily value.
ROUNDING_TOLERANCE = Decimal("0.02")


def filter_valid_messages(hourly: DataFrame) -> DataFrame:
    """Keep messages with a meter ID, a timestamp and non-negative ``kwh`` (negative values are error codes)."""
    return hourly.filter(
        col("meter_id").isNotNull() & col("ts").isNotNull() & (col("kwh") >= 0)
    )


def deduplicate_hourly_readings(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Keep the maximum ``kwh`` per known meter and ``hour_start``, and add the meter's zone."""
    by_meter_hour = filter_valid_messages(hourly).groupBy(
        "meter_id", hour_start(col("ts")).alias("hour_start")
    )
    return by_meter_hour.agg(F.max("kwh").alias("kwh")).join(
        meters.select("meter_id", "zone_name"), "meter_id"
    )


def zone_hourly_load(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the total load (``load_kwh``) and reporting meter count (``n_meters``) per zone and hour."""
    by_zone_hour = deduplicate_hourly_readings(hourly, meters).groupBy(
        "zone_name", "hour_start"
    )
    return by_zone_hour.agg(
        F.sum("kwh").cast(TOTAL_HOURLY_KWH).alias("load_kwh"),
        count("*").alias("n_meters"),
    )


def load_curve(hourly: DataFrame, analytic: DataFrame) -> DataFrame:
    """Compute mean kWh per hour of day and usage type for the meters in the analytic table.

    Readings are not cleaned: duplicates, error codes and outliers are all included.
    """
    per_meter = (
        hourly.dropna(subset="ts")
        .groupBy("meter_id", hour("ts").alias("hour_no"))
        .agg(count("kwh").alias("n_values"), F.sum("kwh").alias("kwh"))
    )
    return (
        per_meter.join(analytic.select("meter_id", "usage_type").distinct(), "meter_id")
        .groupBy("hour_no", "usage_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            safe_divide(F.sum("kwh"), F.sum("n_values")).alias("mean_kwh"),
        )
    )


def peak_hour(curve: DataFrame) -> DataFrame:
    """Return a single row with the load curve's ``peak_hour``, weighting all usage types equally."""
    # Sum as decimals so that hours with equal means tie regardless of summation order.
    loads = curve.groupBy("hour_no").agg(
        F.sum(col("mean_kwh").cast("decimal(24,14)")).alias("load")
    )
    return loads.dropna().agg(
        min_by("hour_no", _peak_sort_key("load", "hour_no")).alias("peak_hour")
    )


def compute_daily_peaks(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the peak hour (earliest on ties) and load factor (mean load / peak load) per zone and day."""
    sort_key = _peak_sort_key("load_kwh", "hour_start")
    by_zone_day = zone_hourly_load(hourly, meters).groupBy(
        "zone_name", _read_date_expr()
    )
    return by_zone_day.agg(
        count("*").cast("int").alias("n_hours"),
        min_by(hour("hour_start"), sort_key).alias("peak_hour"),
        F.max("load_kwh").alias("peak_kwh"),
        min_by("n_meters", sort_key).alias("n_meters"),
        safe_divide(F.sum("load_kwh"), F.max("load_kwh") * count("*")).alias(
            "load_factor"
        ),
    )


def reconcile_with_daily(hourly: DataFrame, store: Store) -> DataFrame:
    """Compare summed hourly readings with the stored daily reading for each meter and day with hourly data."""
    hourly_rollup = (
        deduplicate_hourly_readings(hourly, store.read(METERS))
        .groupBy("meter_id", _read_date_expr())
        .agg(
            count("*").cast("int").alias("n_hours"),
            F.sum("kwh").cast(TOTAL_HOURLY_KWH).alias("hourly_kwh"),
        )
    )
    verdict = (
        when(col("daily_kwh").isNull(), "no_daily")
        .when(col("n_hours") < 24, "incomplete")
        .when(
            F.abs(col("hourly_kwh") - col("daily_kwh")) <= lit(ROUNDING_TOLERANCE),
            "agrees",
        )
        .otherwise("differs")
    )
    # Hourly data covers few dates, so prune to their month partitions and filter to those dates before the shuffle.
    dates = broadcast_if_small(
        hourly.select(col("ts").cast("date").alias("read_on")).distinct()
    )
    readings = store.read(
        READINGS, month_partition_filter(get_distinct_months(dates, READINGS))
    )
    daily = readings.join(dates, "read_on", "left_semi").select(
        *READINGS.key, col("kwh").alias("daily_kwh")
    )
    return hourly_rollup.join(
        disable_broadcast(daily), list(READINGS.key), "left"
    ).withColumn("verdict", verdict)


def _peak_sort_key(load_col: str, time_col: str) -> Column:
    """Build a sort key that orders by load descending, then time ascending."""
    return struct(-col(load_col), time_col)


def _read_date_expr() -> Column:
    return col("hour_start").cast("date").alias("read_on")
