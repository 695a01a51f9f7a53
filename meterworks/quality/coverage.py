"""Coverage checks for readings: gaps, completeness, distinct meter counts and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from meterworks.domain import ACTIVE
from meterworks.functions.calendar import month_start
from meterworks.runtime import checkpoint

# 2^14 registers: sketches of at most 16 kB with a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_FRACTION = 0.02


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive readings of each meter. Rows with null kWh count as present.

    A meter has at most one row per day, so the number of days bounds the size of each window partition.
    """
    previous_date = lag("read_on").over(
        Window.partitionBy("meter_id").orderBy("read_on")
    )
    return readings.select(
        "meter_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("read_on", 1).alias("gap_end"),
        (datediff("read_on", previous_date) - 1).alias("n_days"),
    ).filter(col("n_days") > 0)


def compute_daily_completeness(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the fraction of expected meters that reported a value, per meter zone and date in the readings.

    A meter is expected if its contract is active and its installation date is null or on or before that date.
    Expected counts are a running sum of installations, which avoids a cross join of meters and dates.
    """
    active_meters = meters.filter(col("contract_status") == ACTIVE).select(
        "meter_id", "zone_name", "installed_on"
    )
    is_usable = col("kwh").isNotNull() & (
        coalesce("installed_on", "read_on") <= col("read_on")
    )
    reported_counts = checkpoint(
        readings.drop("zone_name")
        .join(active_meters, "meter_id", "left")
        .groupBy("zone_name", "read_on")
        .agg(count_if(is_usable).alias("n_reported"))
    )
    min_date, max_date = (
        lit(d).cast("date")
        for d in reported_counts.agg(F.min("read_on"), F.max("read_on")).first()
    )

    install_counts = active_meters.groupBy(
        "zone_name", greatest("installed_on", min_date).alias("since")
    ).count()
    zone_window = Window.partitionBy("zone_name").orderBy("since")
    interval_end = coalesce(date_sub(lead("since").over(zone_window), 1), max_date)
    expected_counts = (
        install_counts.filter(col("since") <= max_date)
        .select(
            "zone_name",
            "since",
            interval_end.alias("until"),
            F.sum("count").over(zone_window).alias("n_expected"),
        )
        .select(
            "zone_name",
            explode(sequence("since", "until")).alias("read_on"),
            "n_expected",
        )
        .join(reported_counts.select("read_on"), "read_on", "left_semi")
    )
    return (
        expected_counts.join(reported_counts, ["zone_name", "read_on"], "left")
        .fillna({"n_reported": 0})
        .withColumn("completeness", col("n_reported") / col("n_expected"))
    )


def estimate_reporting_meters(raw_readings: DataFrame) -> DataFrame:
    """Count rows and approximate distinct meters per zone and month. A null zone or month marks a rollup total.

    Rollups merge the per-group HyperLogLog sketches, so each row is hashed once instead of four times.
    """
    sketches = (
        raw_readings.dropna(subset=["meter_id", "read_on", "zone_name"])
        .groupBy("zone_name", month_start("read_on").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("meter_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube("zone_name", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_meters"),
    )


def find_heavy_hitter_meters(
    raw_readings: DataFrame, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the meters that account for more than ``fraction`` of all rows with a non-null meter ID.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan counts
    only the candidates individually, which avoids shuffling every meter ID.
    """
    meter_ids = raw_readings.select("meter_id").dropna()
    candidate_ids = meter_ids.freqItems(["meter_id"], fraction / 2).first()[0]
    group_key = when(col("meter_id").isin(candidate_ids), col("meter_id"))
    counts = meter_ids.groupBy(group_key.alias("meter_id")).agg(
        count("*").alias("approx_rows")
    )
    return counts.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy())
    ).filter(
        col("meter_id").isNotNull()
        & (col("approx_rows") > fraction * col("total_rows"))
    )
