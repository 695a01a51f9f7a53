"""Queries that convert input tables to another storage format and read back the result."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterworks.functions.calendar import month_start
from meterworks.functions.energy import total_kwh
from meterworks.operators.daily_keys import DailyKeyProfile
from meterworks.operators.joins import flag_members
from meterworks.runtime import checkpoint, disable_broadcast, create_scratch_dir
from meterworks.schemas import (
    COMPLAINTS,
    HOURLY_READINGS,
    INCIDENTS,
    RAW_READINGS,
    READINGS,
    Table,
)
from meterworks.sources import catalog
from meterworks.sources.csv_files import export_table, import_table
from meterworks.sources.inputs import read_input
from meterworks.sources.store import Store


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a scratch store from ``data_dir`` and list its columns with their row counts."""
    store = Store(spark, create_scratch_dir(spark, "store"))
    catalog.initialise_store(
        store, Store(spark, data_dir), database=f"{catalog.DEFAULT_DATABASE}_scratch"
    )
    return catalog.build_column_inventory(store)


def csv_delivery_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip raw readings through CSV, number them in file order and flag the first per meter and day."""
    df = _round_trip_csv(spark, data_dir, RAW_READINGS, "gzip").withColumnRenamed(
        "line_no", "row_no"
    )
    possible_duplicates = DailyKeyProfile(df, RAW_READINGS.key).doubtful
    candidates_df = possible_duplicates.candidates(df)
    unique_df = possible_duplicates.others(df).withColumn("is_first", lit(True))
    # Join on the row number rather than the key to avoid skew from heavily duplicated keys.
    first_rows_df = (
        candidates_df.groupBy(*RAW_READINGS.key)
        .agg(F.min("row_no").alias("row_no"))
        .select("row_no")
    )
    return flag_members(
        candidates_df, disable_broadcast(first_rows_df), "is_first"
    ).unionByName(unique_df)


def csv_hourly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip hourly readings through CSV, preserving wall-clock times in any session time zone."""
    return _round_trip_csv(spark, data_dir, HOURLY_READINGS)


def csv_complaints_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip complaints through CSV, preserving their free text."""
    return _round_trip_csv(spark, data_dir, COMPLAINTS)


def csv_incidents_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip network incidents through CSV, parsing start times as wall-clock timestamps."""
    return _round_trip_csv(spark, data_dir, INCIDENTS)


def _round_trip_csv(
    spark: SparkSession, data_dir: str, table: Table, compression: str = "none"
) -> DataFrame:
    export_dir = create_scratch_dir(spark, "export")
    export_table(read_input(spark, data_dir, table), export_dir, table, compression)
    return import_table(spark, export_dir, table, multiline=True)
