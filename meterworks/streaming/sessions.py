"""Sessionise each meter's hourly messages to expose reporting gaps and message bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.calendar import hour_start
from meterworks.streaming.sinks import StreamingResultTable

METER_SESSIONS_SCHEMA = "meter_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_rows bigint, n_missing bigint"

# A longer gap ends a session. Must be at least 60 so that messages in the same clock hour always share a session.
SESSION_GAP_MINUTES = 90


def meter_sessions(
    hourly: DataFrame, result: StreamingResultTable, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per meter session, counting all messages (including duplicates) and those with null kWh."""
    messages_df = hourly.dropna(subset=["meter_id", "ts"])
    return result.fold(
        messages_df,
        lambda sessions_df, batch_df, _: update_sessions(sessions_df, batch_df),
        every,
    )


def update_sessions(sessions_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Merge messages into sessions regardless of arrival order. A late message can bridge two sessions.

    Messages are pre-aggregated to one span per meter and hour before the shuffle, so each window partition is
    bounded by the time range rather than the message count.
    """
    point_spans_df = messages_df.select(
        "meter_id", "ts", "ts", lit(1), isnull("kwh").cast("int")
    ).toDF(*sessions_df.columns)
    spans_df = sessions_df.unionByName(
        _merge_spans(point_spans_df, hour_start(col("first_ts")))
    )

    window = Window.partitionBy("meter_id").orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_ts") > prev_max_ts + make_dt_interval(
        mins=lit(SESSION_GAP_MINUTES)
    )
    sessionised_df = spans_df.withColumn("starts", exceeds_gap).withColumn(
        "session_no", count_if("starts").over(window)
    )
    return _merge_spans(sessionised_df, col("session_no"))


def _merge_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = spans_df.groupBy("meter_id", group_key.alias("together")).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
    )
    return merged_df.drop("together")
