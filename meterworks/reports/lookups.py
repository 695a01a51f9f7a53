"""Direct queries against the store: filtered pagination, summary statistics and ad hoc SQL."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from meterworks.domain import ZONES
from meterworks.functions.calendar import year_month
from meterworks.functions.energy import total_kwh
from meterworks.functions.stats import mean, safe_divide
from meterworks.operators.paging import DEFAULT_PAGE_SIZE, page
from meterworks.runtime import create_small_dataframe
from meterworks.schemas import STORE_TABLES, Table
from meterworks.sources.parquet import MONTH_COLUMN
from meterworks.sources.store import Store


def query_table_page(
    store: Store,
    table: Table,
    zone: str | None = None,
    start: date | None = None,
    end: date | None = None,
    skip: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a store table in key order, with all its columns and ``row_no``.

    Filters are combined with AND, and both dates are inclusive. Predicates are pushed down to the scan,
    and month partitions outside the date range are pruned.
    """
    if start and end and start > end:
        raise ValueError(f"The start {start} lies after the end {end}")
    if (start or end) and not table.date_key:
        raise ValueError(f"The table {table.name} has no day to filter on")
    if zone is not None and "zone_name" not in table.columns:
        raise ValueError(f"The table {table.name} has no zone to filter on")

    row_filter = partition_filter = lit(True)
    if zone is not None:
        row_filter &= col("zone_name") == _validate_zone(zone)
    if start:
        row_filter &= col(table.date_key) >= start
        partition_filter &= col(MONTH_COLUMN) >= year_month(lit(start))
    if end:
        row_filter &= col(table.date_key) <= end
        partition_filter &= col(MONTH_COLUMN) <= year_month(lit(end))
    return page(
        store.read(table, partition_filter).filter(row_filter), table.key, skip, limit
    )


def compute_global_stats(readings: DataFrame) -> DataFrame:
    """Return a single row with total kWh, mean kWh (ignoring nulls) and the reading count (including nulls)."""
    return readings.agg(
        total_kwh().alias("total_kwh"),
        mean("kwh").alias("mean_kwh"),
        count("*").alias("n_readings"),
    )


def zone_stats(readings: DataFrame, zone: str | None = None) -> DataFrame:
    """Compute total, mean and peak kWh and the latest peak date for the given zone, or for each zone.

    Zones with no non-null readings are still returned, with a total of 0.
    """
    zones = ZONES if zone is None else (_validate_zone(zone),)
    # Pre-aggregate by day before finding the peak, so the large aggregation needs no sort.
    daily_stats = (
        readings.filter(col("zone_name").isin(*zones) & col("kwh").isNotNull())
        .groupBy("zone_name", "read_on")
        .agg(
            count("*").alias("n_readings"),
            F.sum("kwh").alias("kwh"),
            F.max("kwh").alias("peak_kwh"),
        )
    )
    zone_spine = create_small_dataframe(
        readings.sparkSession, [(name,) for name in zones], "zone_name string"
    )
    return (
        daily_stats.unionByName(zone_spine, allowMissingColumns=True)
        .groupBy("zone_name")
        .agg(
            total_kwh().alias("total_kwh"),
            safe_divide(F.sum("kwh"), F.sum("n_readings")).alias("mean_kwh"),
            F.max("peak_kwh").alias("peak_kwh"),
            max_by("read_on", struct("peak_kwh", "read_on")).alias("peak_on"),
        )
    )


def run_select(
    store: Store, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SELECT with ``:name`` parameters against the store's tables, registered by name as temp views.

    Parameters are bound as values, never interpolated. The statement is wrapped in parentheses so that Spark
    accepts only a query, which prevents accidental writes or drops. The readings view also exposes the
    partition column ``year_month`` (e.g. 202503); filter on it to enable partition pruning.
    """
    for table in filter(store.has, STORE_TABLES):
        store.read_with_month(table).createOrReplaceTempView(table.name)
    return store.spark.sql(
        f"(\n{statement.strip().rstrip(';')}\n)", args=dict(parameters or {})
    )


def _validate_zone(zone: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"Unknown zone {zone!r}; the zones are {', '.join(ZONES)}")
    return zone
