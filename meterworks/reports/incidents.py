"""Network incident reports covering affected load and customer complaints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    make_dt_interval,
    sha2,
    struct,
    try_divide,
    zeroifnull,
)

from meterworks.functions.calendar import hour_start, month_start, fraction_of_hour
from meterworks.functions.stats import safe_divide
from meterworks.reports.hourly import zone_hourly_load
from meterworks.runtime import broadcast_if_small

_INCIDENT_COLUMNS = ["incident_id", "zone_name", "started_at", "duration_min"]
_ZONE_MONTH_KEYS = ["zone_name", "month_start"]


def compute_load_exposure(
    incidents: DataFrame, hourly: DataFrame, meters: DataFrame
) -> DataFrame:
    """Compute the number of overlapping metered hours and the exposed energy for each distinct incident.

    Each hour's load is prorated by the fraction of the hour that the incident covers. Exposure is the
    difference between the zone's cumulative load at the end and at the start, so each incident needs only
    two lookups, regardless of its duration or overlap with other incidents.
    """
    start = col("started_at")
    end = col("started_at") + make_dt_interval(mins="duration_min")
    intervals = (
        incidents.select(*_INCIDENT_COLUMNS)
        .dropna()
        .filter(col("duration_min") > 0)
        .distinct()
        .withColumns({"start_hour": hour_start(start), "end_hour": hour_start(end)})
    )
    boundaries = intervals.select(
        "zone_name", explode(array("start_hour", "end_hour")).alias("hour_start")
    )
    cumulative = broadcast_if_small(
        _compute_cumulative_load(
            zone_hourly_load(hourly, meters), boundaries.distinct()
        )
    )

    at_start = col("at_start")
    at_end = col("at_end")
    ends_in_metered_hour = at_end.load_kwh.isNotNull() & (end > col("end_hour"))
    whole_hours_kwh = (at_end.kwh_before - at_start.kwh_before).cast("double")
    exposed_kwh = (
        whole_hours_kwh
        - zeroifnull(at_start.load_kwh) * fraction_of_hour(start)
        + zeroifnull(at_end.load_kwh) * fraction_of_hour(end)
    )
    return (
        intervals.join(
            cumulative.toDF("zone_name", "start_hour", "at_start"),
            ["zone_name", "start_hour"],
        )
        .join(
            cumulative.toDF("zone_name", "end_hour", "at_end"),
            ["zone_name", "end_hour"],
        )
        .select(
            *_INCIDENT_COLUMNS,
            (
                at_end.hours_before
                - at_start.hours_before
                + ends_in_metered_hour.cast("int")
            ).alias("n_hours"),
            exposed_kwh.alias("exposed_kwh"),
        )
    )


def compute_service_quality(
    incidents: DataFrame, complaints: DataFrame, meters: DataFrame
) -> DataFrame:
    """Compute incident count, outage minutes per meter, complaint count and mean rating per zone and month.

    Exact duplicate rows are dropped. A complaint counts in every zone in which its customer has a meter.
    """
    meter_minutes = col("duration_min").cast("decimal(10,0)") * col("meters_hit")
    incident_stats = (
        incidents.dropna(subset="started_at")
        .distinct()
        .groupBy(
            "zone_name",
            month_start(col("started_at").cast("date")).alias("month_start"),
        )
        .agg(
            count("*").alias("n_incidents"), F.sum(meter_minutes).alias("meter_minutes")
        )
    )
    per_customer = (
        complaints.dropna(subset="filed_on")
        # Hash the long message text so that deduplication shuffles only the digest.
        .withColumn("message", sha2("message", 256))
        .distinct()
        .groupBy("customer_id", month_start("filed_on").alias("month_start"))
        .agg(
            count("*").alias("n_filed"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("points"),
        )
    )
    complaint_stats = (
        per_customer.join(
            meters.select("customer_id", "zone_name").distinct(), "customer_id"
        )
        .groupBy(*_ZONE_MONTH_KEYS)
        .agg(
            F.sum("n_filed").alias("n_complaints"),
            try_divide(F.sum("points"), F.sum("n_rated")).alias("mean_rating"),
        )
    )
    meter_counts = meters.groupBy("zone_name").agg(count("*").alias("n_meters"))
    return (
        incident_stats.join(complaint_stats, _ZONE_MONTH_KEYS, "full")
        .join(meter_counts, "zone_name")
        .select(
            *_ZONE_MONTH_KEYS,
            zeroifnull("n_incidents").alias("n_incidents"),
            zeroifnull("n_complaints").alias("n_complaints"),
            safe_divide(zeroifnull("meter_minutes"), col("n_meters")).alias(
                "minutes_per_meter"
            ),
            "mean_rating",
        )
    )


def _compute_cumulative_load(loads: DataFrame, boundary_hours: DataFrame) -> DataFrame:
    """Return the load per zone and hour, with running totals of the preceding metered hours and energy.

    Each zone has one row per hour, so window partition size is bounded by the time range.
    """
    window = (
        Window.partitionBy("zone_name")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = struct(
        "load_kwh",
        count("load_kwh").over(window).alias("hours_before"),
        zeroifnull(F.sum("load_kwh").over(window)).alias("kwh_before"),
    )
    zone_hours = loads.join(boundary_hours, ["zone_name", "hour_start"], "full")
    return zone_hours.select("zone_name", "hour_start", state.alias("state"))
