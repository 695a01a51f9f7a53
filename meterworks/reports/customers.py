"""Customer reports. Readings are pre-aggregated per meter to avoid skew from customers with many meters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide, when, year

from meterworks.domain import ACTIVE
from meterworks.functions.energy import total_kwh
from meterworks.functions.stats import mean
from meterworks.operators.medians import with_ratio_to_median
from meterworks.reports.consumption import filter_non_null_kwh


def compute_consumption_intensity(
    readings: DataFrame, meters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's daily kWh per person and per square metre, plus the latter's ratio to the segment median.

    Daily kWh is the sum of the mean readings of the customer's meters.
    """

    def daily_kwh_per(denominator_col: str) -> Column:
        return when(col(denominator_col) > 0, try_divide("daily_kwh", denominator_col))

    meter_means = (
        filter_non_null_kwh(readings)
        .groupBy("meter_id")
        .agg(mean("kwh").alias("mean_kwh"))
    )
    customer_intensity = (
        meter_means.join(meters, "meter_id")
        .groupBy("customer_id")
        .agg(count("*").alias("n_meters"), F.sum("mean_kwh").alias("daily_kwh"))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "segment",
            "n_meters",
            "daily_kwh",
            daily_kwh_per("area_m2").alias("kwh_per_m2"),
            daily_kwh_per("household_size").alias("kwh_per_person"),
        )
    )
    return with_ratio_to_median(
        customer_intensity, "segment", "kwh_per_m2", "segment_ratio"
    )


def compute_cohort_retention(
    readings: DataFrame, meters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return retention and the total energy of all customers, per signup year and segment.

    Customers with an active contract count as retained. Those without meters are neither retained nor churned.
    """
    meter_totals = readings.groupBy("meter_id").agg(F.sum("kwh").alias("kwh"))
    customer_activity = (
        meters.join(meter_totals, "meter_id", "left")
        .groupBy("customer_id")
        .agg(
            bool_or(col("contract_status") == ACTIVE).alias("is_active"),
            F.sum("kwh").alias("kwh"),
        )
    )
    return (
        customers.join(customer_activity, "customer_id", "left")
        .groupBy(year("joined_on").alias("cohort_year"), "segment")
        .agg(
            count("*").alias("n_customers"),
            count_if("is_active").alias("n_active"),
            count_if(~col("is_active")).alias("n_lost"),
            try_divide(count_if("is_active"), count("is_active")).alias("retention"),
            total_kwh().alias("total_kwh"),
        )
    )
