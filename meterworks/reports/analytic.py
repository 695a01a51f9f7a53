"""The analytic table: readings enriched with meter, customer, weather and calendar attributes."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, month, weekday, when, year
from pyspark.sql.types import BooleanType

from meterworks.functions.calendar import is_weekend, month_start, season
from meterworks.functions.energy import total_kwh
from meterworks.operators.joins import flag_members
from meterworks.runtime import broadcast_if_small, run_concurrently
from meterworks.schemas import (
    CUSTOMERS,
    INT,
    METERS,
    READINGS,
    STORE_TABLES,
    TEXT,
    WEATHER,
    Field,
    Table,
)
from meterworks.sources.outputs import Outputs
from meterworks.sources.parquet import get_distinct_months, read_parquet, write_parquet
from meterworks.sources.store import Store

_METER_COLUMNS = ("usage_type", "heating_type", "kva")
_CUSTOMER_COLUMNS = ("segment", "area_m2", "household_size")
_WEATHER_COLUMNS = ("temp_mean", "hdd")
ZONE_DAY_KEY = ["zone_name", "read_on"]

ANALYTIC = Table(
    "analytic",
    "Readings with everything that analyses group them by",
    (
        *READINGS.fields,
        *map(METERS.field, _METER_COLUMNS),
        *map(CUSTOMERS.field, _CUSTOMER_COLUMNS),
        *map(WEATHER.field, _WEATHER_COLUMNS),
        Field("month_no", INT, "Month of the year, 1 to 12"),
        Field("year_no", INT, "Year"),
        Field("weekday_no", INT, "Monday 0 to Sunday 6"),
        Field("is_weekend", BooleanType(), "Saturday or Sunday"),
        Field("season", TEXT, "Meteorological season"),
    ),
    key=READINGS.key,
    monthly_by=READINGS.monthly_by,
)

# Manifest of the store files the table was built from. It is deleted when the table is overwritten.
COVERAGE_OUTPUT = f"{ANALYTIC.name}/_coverage.json"


def enrich_readings(
    readings: DataFrame, meters: DataFrame, customers: DataFrame, weather: DataFrame
) -> DataFrame:
    """Inner join readings to their meter, customer, and the weather for the reading's date and zone.

    Unmatched readings are dropped (see ``audit_join_coverage``); readings with null kWh are kept. Meters are
    joined to customers first to avoid shuffling readings by customer, where a large landlord would cause skew.
    """
    meter_attributes = meters.join(customers, "customer_id").select(
        "meter_id", *_METER_COLUMNS, *_CUSTOMER_COLUMNS
    )
    enriched_readings = readings.join(
        broadcast_if_small(meter_attributes, bounded_by=meters), "meter_id"
    )
    calendar_exprs = {
        "month_no": month("read_on"),
        "year_no": year("read_on"),
        "weekday_no": weekday("read_on"),
        "is_weekend": is_weekend("read_on"),
        "season": season("read_on"),
    }
    weather_lookup = broadcast_if_small(weather, bounded_by=weather)
    return (
        with_weather(enriched_readings, weather_lookup)
        .withColumns(calendar_exprs)
        .select(*ANALYTIC.columns)
    )


def with_weather(df: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``temp_mean`` and ``hdd`` by joining the weather on ``zone_name`` and ``read_on``."""
    weather_lookup = weather.select(
        "zone_name", col("observed_on").alias("read_on"), *_WEATHER_COLUMNS
    )
    return df.join(weather_lookup, ZONE_DAY_KEY, how)


def analytic_view(store: Store) -> DataFrame:
    """Return the store's analytic table without materialising it."""
    return enrich_readings(
        store.read(READINGS),
        store.read(METERS),
        store.read(CUSTOMERS),
        store.read(WEATHER),
    )


def read_analytic_table(
    outputs: Outputs, month_filter: Column | None = None
) -> DataFrame:
    """Read the analytic table as last built or refreshed, optionally limited to months matching ``month_filter``."""
    return read_parquet(
        outputs.spark, outputs.path(ANALYTIC.name), ANALYTIC, month_filter
    )


def build_analytic(store: Store, outputs: Outputs) -> DataFrame:
    """Build and overwrite the analytic table, report its size and return the written data."""
    tables = {table: store.read(table) for table in STORE_TABLES}
    enriched_readings = enrich_readings(
        tables[READINGS], tables[METERS], tables[CUSTOMERS], tables[WEATHER]
    )
    _, months_with_orphans = run_concurrently(
        store.spark,
        partial(
            write_parquet,
            enriched_readings,
            outputs.path(ANALYTIC.name),
            ANALYTIC,
            "overwrite",
        ),
        partial(orphan_months, tables[READINGS], tables),
    )
    record_source_coverage(outputs, tables, months_with_orphans)
    analytic = read_analytic_table(outputs)
    audit_metrics = analytic.agg(
        count("*").alias("n_rows"),
        lit(len(analytic.columns)).alias("n_columns"),
        count_if(col("kwh").isNull()).alias("n_missing_kwh"),
    )
    outputs.report(ANALYTIC.name, audit_metrics)
    return analytic


def orphan_months(readings: DataFrame, tables: dict[Table, DataFrame]) -> list[int]:
    """Return the months with readings whose meter or customer is missing and may arrive in a later load."""
    valid_meter_ids = (
        tables[METERS]
        .join(tables[CUSTOMERS], "customer_id", "left_semi")
        .select("meter_id")
    )
    orphan_readings = readings.join(
        broadcast_if_small(valid_meter_ids, bounded_by=tables[METERS]),
        "meter_id",
        "left_anti",
    )
    return get_distinct_months(orphan_readings, READINGS)


def record_source_coverage(
    outputs: Outputs, tables: dict[Table, DataFrame], months_with_orphans: list[int]
) -> None:
    """Write a manifest marking the input files of ``tables`` as processed and listing months with orphan readings."""
    manifest = {
        "files": {table.name: df.inputFiles() for table, df in tables.items()},
        "orphan_months": months_with_orphans,
    }
    outputs.files.write_text(outputs.path(COVERAGE_OUTPUT), json.dumps(manifest))


def audit_join_coverage(
    readings: DataFrame, meters: DataFrame, customers: DataFrame, weather: DataFrame
) -> DataFrame:
    """Summarise readings and energy by month and outcome: joined into the analytic table, or the reason dropped.

    ``n_zone_differs`` counts readings whose zone differs from their meter's.
    """
    meter_attributes = flag_members(
        meters, customers.select("customer_id"), "has_customer"
    ).select("meter_id", col("zone_name").alias("meter_zone"), "has_customer")
    weather_keys = weather.select("zone_name", col("observed_on").alias("read_on"))
    outcome = (
        when(col("has_customer").isNull(), "no_meter")
        .when(~col("has_customer"), "no_customer")
        .when(col("zone_name").isNull(), "no_zone")
        .when(~col("has_weather"), "no_weather")
        .otherwise("joined")
    )
    enriched_readings = readings.join(
        broadcast_if_small(meter_attributes, bounded_by=meters), "meter_id", "left"
    )
    return (
        flag_members(enriched_readings, weather_keys, "has_weather")
        .groupBy(month_start("read_on").alias("month_start"), outcome.alias("outcome"))
        .agg(
            count("*").alias("n_readings"),
            count_if(col("kwh").isNull()).alias("n_missing_kwh"),
            count_if(col("zone_name") != col("meter_zone")).alias("n_zone_differs"),
            total_kwh().alias("total_kwh"),
        )
    )
