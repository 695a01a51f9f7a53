"""Incrementally update each meter's fraud profile without rescanning its history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterworks.fraud.features import (
    EDGE_WINDOW_SIZE,
    ratio_of_means,
    with_edge_window_flags,
)
from meterworks.functions.energy import to_hundredths
from meterworks.streaming.sinks import StreamingResultTable

# Fixed-size state stored with each profile: the exact sum and sum of squares of readings in hundredths of a kWh,
# and the meter's earliest and latest readings in ``ends``.
STATE_COLUMNS = ("total", "squares", "ends")
METER_PROFILES_SCHEMA = (
    "meter_id string, last_on date, n_days bigint, n_zero bigint, mean_kwh double, std_kwh double, "
    "drop_ratio double, total bigint, squares decimal(30,0), ends array<struct<read_on: date, value: bigint>>"
)


def meter_profiles(
    readings: DataFrame, result: StreamingResultTable, every: str | None = None
) -> StreamingQuery:
    """Maintain one profile per meter. The stream must be unique by meter and day, like the store's readings."""
    return result.fold(
        readings,
        lambda profiles_df, batch_df, _: update_profiles(profiles_df, batch_df),
        every,
    )


def update_profiles(profiles_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings into the profiles. Out-of-order readings are placed by date, even among a meter's earliest.

    Only a batch's first and last readings can fall in the edge windows of a meter's full history, so no array
    ever exceeds ``4 * EDGE_WINDOW_SIZE`` elements.
    """
    value = col("value")
    edge_reading = when(col("is_early") | col("is_late"), struct("read_on", "value"))
    batch_stats_df = (
        with_edge_window_flags(readings)
        .withColumn("value", to_hundredths(col("kwh")))
        .groupBy("meter_id")
        .agg(
            count(value).alias("n_days"),
            count_if(value == 0).alias("n_zero"),
            F.sum(value).alias("total"),
            F.sum((value * value).cast("decimal(18,0)")).alias("squares"),
            collect_list(edge_reading).alias("ends"),
        )
    )
    merged_df = (
        profiles_df.select(*batch_stats_df.columns)
        .union(batch_stats_df)
        .groupBy("meter_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_days", "n_zero", "total", "squares")
            ),
            sort_array(flatten(collect_list("ends"))).alias("ends"),
        )
    )
    return _with_profile_metrics(_trim_to_head_and_tail(merged_df))


def _trim_to_head_and_tail(stats_df: DataFrame) -> DataFrame:
    """Keep only each meter's first and last ``EDGE_WINDOW_SIZE`` readings; the rest cannot re-enter either window."""
    needs_trim = size("ends") > 2 * EDGE_WINDOW_SIZE
    return stats_df.withColumn(
        "ends", when(needs_trim, concat(*_slice_head_and_tail())).otherwise(col("ends"))
    )


def _with_profile_metrics(stats_df: DataFrame) -> DataFrame:
    n = col("n_days")
    total = col("total").cast("decimal(18,0)")
    variance_numerator = (n * col("squares") - total * total).cast("double")
    head, tail = _slice_head_and_tail()
    return stats_df.withColumns(
        {
            "last_on": element_at("ends", -1).read_on,
            "mean_kwh": try_divide("total", 100 * n),
            "std_kwh": sqrt(try_divide(variance_numerator, n * (n - 1))) / 100,
            "drop_ratio": ratio_of_means(*_sum_and_count(tail), *_sum_and_count(head)),
        }
    )


def _slice_head_and_tail() -> tuple[Column, Column]:
    tail_start = greatest(size("ends") - EDGE_WINDOW_SIZE + 1, lit(1))
    return F.slice("ends", 1, EDGE_WINDOW_SIZE), F.slice(
        "ends", tail_start, EDGE_WINDOW_SIZE
    )


def _sum_and_count(readings: Column) -> tuple[Column, Column]:
    values = array_compact(readings.getField("value"))
    return aggregate(
        values, lit(0).cast("bigint"), lambda total, value: total + value
    ), size(values)
