"""Dry-run jobs that read the store and a delivery from a data directory. All changes go to a scratch copy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from meterworks.functions.energy import total_kwh
from meterworks.ingest import corrections, deletion
from meterworks.operators.joins import union_all
from meterworks.runtime import (
    run_concurrently,
    create_scratch_dir,
    create_small_dataframe,
)
from meterworks.schemas import (
    CUSTOMERS,
    RAW_TABLE_BY_STORE_TABLE,
    METERS,
    RAW_READINGS,
    READINGS,
    STORE_TABLES,
    WEATHER,
    Table,
)
from meterworks.sources.csv_files import export_table
from meterworks.sources.inputs import Delivery, read_delivery, read_input
from meterworks.sources.store import Store, create_scratch_copy

_LOAD_REPORT_SCHEMA = (
    "run_no int, table_name string, n_read bigint, n_repeated bigint, n_skipped bigint, n_rejected bigint, "
    "n_inserted bigint, n_filled bigint, n_stored bigint"
)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery as corrections for known meters and return the inserted and updated readings."""
    store = create_scratch_copy(spark, data_dir, [METERS, READINGS])
    return corrections.upsert_corrections(
        store, read_input(spark, data_dir, RAW_READINGS)
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete former customers and retired meters, then return each table's remaining ids with their row counts."""
    tables = [CUSTOMERS, METERS, READINGS]
    store = create_scratch_copy(spark, data_dir, tables)
    meters = store.read(METERS)
    deletion.cascade_delete(
        store,
        deletion.find_former_customers(meters),
        deletion.find_retired_meters(meters),
    )
    return union_all(
        store.read(table)
        .groupBy(
            lit(table.name).alias("table_name"), col(table.text_key).alias("entity_id")
        )
        .agg(count("*").alias("n_rows"))
        for table in tables
    )
