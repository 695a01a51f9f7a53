"""Hourly load per zone, with replayed messages deduplicated however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.calendar import hour_start, year_month
from meterworks.reports.hourly import filter_valid_messages
from meterworks.sources.files import FileSystem
from meterworks.sources.parquet import MONTH_COLUMN, month_partition_filter
from meterworks.streaming.sinks import StreamingResultTable

ZONE_HOURLY_LOAD_SCHEMA = "zone_name string, hour_start timestamp_ntz, n_values bigint, total_kwh decimal(18,3)"


def zone_hourly_load(
    hourly: DataFrame,
    meters: DataFrame,
    result: StreamingResultTable,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the count and total kWh of distinct valid messages per meter zone and hour."""
    meter_zones_df = meters.select("meter_id", "zone_name")

    def merge_batch(
        state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        new_df = _deduplicate_across_batches(
            batch_df, f"{result.root}/messages", batch_id
        ).join(meter_zones_df, "meter_id")
        increments_df = new_df.select("zone_name", hour_start(col("ts")), lit(1), "kwh")
        grouped = state_df.union(increments_df).groupBy("zone_name", "hour_start")
        return grouped.agg(
            F.sum("n_values").alias("n_values"), F.sum("total_kwh").alias("total_kwh")
        )

    return result.fold(filter_valid_messages(hourly), merge_batch, every)


def _deduplicate_across_batches(
    batch_df: DataFrame, history_dir: str, batch_id: int
) -> DataFrame:
    """Save and return the distinct messages not seen in any earlier batch.

    A streaming ``dropDuplicates`` would keep all history in executor state and send every duplicate of a message
    to one task. Instead, history is stored in Parquet, sorted by day so that only the batch's days are scanned,
    and duplicates are removed map-side before the shuffle.
    """
    spark = batch_df.sparkSession
    reader = spark.read.schema(
        f"{batch_df.schema.toDDL()}, day date, batch_no bigint, {MONTH_COLUMN} int"
    )
    date_columns = {"day": col("ts").cast("date"), MONTH_COLUMN: year_month("ts")}
    new_df = batch_df.distinct().withColumns(date_columns)
    if FileSystem(spark, history_dir).exists(history_dir):
        month_by_day = dict(
            batch_df.select(*date_columns.values()).distinct().collect()
        )
        date_filter = month_partition_filter(set(month_by_day.values())) & col(
            "day"
        ).isin(list(month_by_day))
        seen_df = reader.parquet(history_dir).filter(
            (col("batch_no") < batch_id) & date_filter
        )
        new_df = new_df.join(seen_df, batch_df.columns, "left_anti")
    batch_dir = f"{history_dir}/batch_no={batch_id}"
    new_df.sortWithinPartitions(MONTH_COLUMN, "day").write.partitionBy(
        MONTH_COLUMN
    ).mode("overwrite").parquet(batch_dir)
    return reader.parquet(batch_dir).select(*batch_df.columns)
