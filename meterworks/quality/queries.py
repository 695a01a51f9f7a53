"""Data quality reports over a directory containing the store, a delivery and the auxiliary input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterworks.operators.joins import union_all
from meterworks.quality import coverage, integrity
from meterworks.schemas import (
    CUSTOMERS,
    RAW_TABLE_BY_STORE_TABLE,
    FRAUD_CASES,
    HOURLY_READINGS,
    METERS,
    RAW_METERS,
    RAW_READINGS,
    READINGS,
    STORE_TABLES,
    Table,
)
from meterworks.sources.inputs import read_input
from meterworks.sources.store import Store

_PARENT_TABLES = {
    RAW_METERS: CUSTOMERS,
    RAW_READINGS: METERS,
    HOURLY_READINGS: METERS,
    FRAUD_CASES: METERS,
}


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered values that violate a not-null, length, allowed-values or range constraint."""
    return union_all(
        integrity.find_check_violations(read_input(spark, data_dir, t), t)
        for t in RAW_TABLE_BY_STORE_TABLE.values()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the delivery."""
    return union_all(
        integrity.find_key_violations(read_input(spark, data_dir, t), t)
        for t in RAW_TABLE_BY_STORE_TABLE.values()
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced customer and meter IDs that exist in neither the store nor the delivery."""
    store = Store(spark, data_dir)

    def find_missing_ids(child: Table, parent: Table) -> DataFrame:
        key_col = parent.text_key
        parent_keys = (
            store.read(parent)
            .select(key_col)
            .union(
                read_input(spark, data_dir, RAW_TABLE_BY_STORE_TABLE[parent]).select(
                    key_col
                )
            )
        )
        orphan_keys = integrity.find_orphan_keys(
            read_input(spark, data_dir, child), parent_keys, key_col
        )
        return orphan_keys.select(
            lit(child.name).alias("table_name"),
            col(key_col).alias("missing_id"),
            "n_rows",
        )

    return union_all(
        find_missing_ids(child, parent) for child, parent in _PARENT_TABLES.items()
    )


def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored values that violate the stricter rules required by downstream consumers."""
    store = Store(spark, data_dir)
    return union_all(
        integrity.find_serving_violations(store.read(table), table)
        for table in STORE_TABLES
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges for which a meter has no stored reading."""
    return coverage.find_reading_gaps(Store(spark, data_dir).read(READINGS))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of active meters with a usable reading, per zone and day."""
    store = Store(spark, data_dir)
    return coverage.compute_daily_completeness(store.read(READINGS), store.read(METERS))


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters in the delivery per zone and month, with rollup totals."""
    return coverage.estimate_reporting_meters(read_input(spark, data_dir, RAW_READINGS))


def approx_flooding_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-hitter meters that account for an excessive share of the delivery's rows."""
    return coverage.find_heavy_hitter_meters(read_input(spark, data_dir, RAW_READINGS))
