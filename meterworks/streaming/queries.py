"""Queries that replay an input table through a streaming job into scratch storage and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from meterworks.runtime import create_scratch_dir
from meterworks.schemas import CUSTOMERS, METERS, RAW_READINGS, READINGS
from meterworks.sources.inputs import read_delivery
from meterworks.sources.store import Store, create_scratch_copy
from meterworks.streaming.arrivals import read_file_stream
from meterworks.streaming.ingestion import STREAM_LABEL, ingest_readings
from meterworks.streaming.live_results import STREAMING_JOBS


def stream_zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand and degree days per zone."""
    return _replay_stream(spark, data_dir, "zone_daily_demand")


def stream_complaint_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint volume and satisfaction per month and channel."""
    return _replay_stream(spark, data_dir, "complaint_kpis")


def stream_zone_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load per zone after deduplicating replayed messages."""
    return _replay_stream(spark, data_dir, "zone_hourly_load")


def stream_meter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's sessions of continuous hourly reporting."""
    return _replay_stream(spark, data_dir, "meter_sessions")


def stream_meter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's fraud profile."""
    return _replay_stream(spark, data_dir, "meter_profiles")


def _replay_stream(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    job = STREAMING_JOBS[job_name]
    store = Store(spark, data_dir)
    return job.run(store.path(job.follows), store, create_scratch_dir(spark, "stream"))
