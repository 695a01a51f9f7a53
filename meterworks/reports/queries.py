"""Report queries over a data directory with the store and side tables. Output files go to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterworks.domain import ACTIVE
from meterworks.operators.joins import union_all
from meterworks.quality.integrity import key_columns
from meterworks.reports import (
    analytic,
    consumption,
    customers,
    dashboards,
    hourly,
    incidents,
    load_shapes,
    lookups,
)
from meterworks.schemas import (
    COMPLAINTS,
    CUSTOMERS,
    FRAUD_CASES,
    HOURLY_READINGS,
    INCIDENTS,
    METERS,
    READINGS,
    SIDE_TABLES,
    STORE_TABLES,
    WEATHER,
    Table,
)
from meterworks.sources.inputs import read_input
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store

READING_REQUESTS = (
    {"zone": "Val-Nord", "start": date(2025, 1, 1), "end": date(2025, 1, 31)},
    {"zone": "Centre-Ville", "skip": 500, "limit": 1000},
    {"start": date(2025, 12, 25), "skip": 20},
)
WEATHER_REQUESTS = (
    {"zone": "Rives-Sud", "start": date(2025, 1, 1), "end": date(2025, 1, 31)},
    {"zone": "Centre-Ville", "skip": 500, "limit": 1000},
    {"end": date(2024, 9, 30), "skip": 2000, "limit": 200},
)

ENERGY_BY_TOWN_SQL = """
    SELECT town, segment,
           count(*) AS n_meters,
           sum(n_readings) AS n_readings,
           CAST(coalesce(sum(kwh), 0) AS DECIMAL(18, 2)) AS total_kwh
    FROM (
        SELECT meter_id, count(*) AS n_readings, sum(kwh) AS kwh
        FROM readings
        WHERE read_on BETWEEN :start AND :end
          AND year_month BETWEEN year(:start) * 100 + month(:start) AND year(:end) * 100 + month(:end)
        GROUP BY meter_id
    )
    JOIN meters USING (meter_id)
    JOIN customers USING (customer_id)
    WHERE contract_status = :status
    GROUP BY town, segment
"""


def build_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the analytic table, then read it back."""
    return analytic.build_analytic(Store(spark, data_dir), Outputs.scratch(spark))


def analytic_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings and energy retained or dropped by the analytic table's joins, per month and reason."""
    return analytic.audit_join_coverage(
        *_read_tables(spark, data_dir, READINGS, METERS, CUSTOMERS, WEATHER)
    )


def descriptive_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise seasonality, cold-weather effects, and median consumption by usage type, zone and weekend."""
    return consumption.compute_descriptive_stats(_build_analytic_view(spark, data_dir))


def heating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between cold weather and consumption for each heating type."""
    return consumption.compute_heating_correlation(
        consumption.aggregate_daily_totals(
            _build_analytic_view(spark, data_dir), "heating_type"
        )
    )


def demand_vs_hdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily network demand with temperature, heating degree days and season."""
    return consumption.compute_daily_demand(
        consumption.aggregate_daily_totals(_build_analytic_view(spark, data_dir))
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily consumption per zone and usage type."""
    return consumption.estimate_consumption_quantiles(
        _build_analytic_view(spark, data_dir)
    )


def meter_thermal_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base load and additional consumption per heating degree day."""
    return consumption.compute_thermal_sensitivity(
        *_read_tables(spark, data_dir, READINGS, WEATHER)
    )


def zone_climate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate-adjusted household consumption per zone."""
    return consumption.compute_climate_benchmark(_build_analytic_view(spark, data_dir))


def dashboard_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the network operations dashboard."""
    side_tables = _read_tables(spark, data_dir, HOURLY_READINGS, INCIDENTS)
    return dashboards.operations(
        _build_analytic_view(spark, data_dir), *side_tables, Outputs.scratch(spark)
    ).drop("display")


def dashboard_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the finance dashboard."""
    cases = read_input(spark, data_dir, FRAUD_CASES)
    return dashboards.finance(
        _build_analytic_view(spark, data_dir), cases, Outputs.scratch(spark)
    ).drop("display")


def dashboard_customer_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the customer relations dashboard."""
    complaints = read_input(spark, data_dir, COMPLAINTS)
    return dashboards.customer_relations(complaints, Outputs.scratch(spark)).drop(
        "display"
    )


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs of all three dashboards, with the display text for each card."""
    side_tables = {table: read_input(spark, data_dir, table) for table in SIDE_TABLES}
    return dashboards.publish_dashboards(
        _build_analytic_view(spark, data_dir), side_tables, Outputs.scratch(spark)
    )


def hourly_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load per hour of day and usage type."""
    return hourly.load_curve(
        read_input(spark, data_dir, HOURLY_READINGS),
        _build_analytic_view(spark, data_dir),
    )


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter's hourly readings with its daily reading."""
    return hourly.reconcile_with_daily(
        read_input(spark, data_dir, HOURLY_READINGS), Store(spark, data_dir)
    )


def zone_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour per zone and day."""
    return hourly.compute_daily_peaks(
        *_read_tables(spark, data_dir, HOURLY_READINGS, METERS)
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters by the shape of their daily load curve."""
    return load_shapes.cluster_load_shapes(read_input(spark, data_dir, HOURLY_READINGS))


def incident_load_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metered load in the affected zone during each incident."""
    return incidents.compute_load_exposure(
        *_read_tables(spark, data_dir, INCIDENTS, HOURLY_READINGS, METERS)
    )


def zone_service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident, complaint and satisfaction metrics per zone and month."""
    return incidents.compute_service_quality(
        *_read_tables(spark, data_dir, INCIDENTS, COMPLAINTS, METERS)
    )


def consumption_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's consumption, normalised by floor area and household size, with their segment."""
    return customers.compute_consumption_intensity(
        *_read_tables(spark, data_dir, READINGS, METERS, CUSTOMERS)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by sign-up year and segment."""
    return customers.compute_cohort_retention(
        *_read_tables(spark, data_dir, READINGS, METERS, CUSTOMERS)
    )


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total energy, mean energy and row count across all readings."""
    return lookups.compute_global_stats(Store(spark, data_dir).read(READINGS))


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean and peak reading per zone."""
    return lookups.zone_stats(Store(spark, data_dir).read(READINGS))


def filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages for ``READING_REQUESTS``, tagged with the request number."""
    return _run_lookup_requests(Store(spark, data_dir), READINGS, READING_REQUESTS)


def filter_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages for ``WEATHER_REQUESTS``, tagged with the request number."""
    return _run_lookup_requests(Store(spark, data_dir), WEATHER, WEATHER_REQUESTS)


def table_pages(
    spark: SparkSession, data_dir: str, skip: int = 10, limit: int = 1000
) -> DataFrame:
    """Return one page of keys from each store table, using the same offset and limit."""
    store = Store(spark, data_dir)
    return union_all(
        lookups.query_table_page(store, table, skip=skip, limit=limit).select(
            lit(table.name).alias("table_name"), "row_no", *key_columns(table)
        )
        for table in STORE_TABLES
    )


def parameterised_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winter consumption of active meters per town and segment using an ad hoc parameterised query."""
    parameters = {
        "start": date(2024, 12, 1),
        "end": date(2025, 2, 28),
        "status": ACTIVE,
    }
    return lookups.run_select(Store(spark, data_dir), ENERGY_BY_TOWN_SQL, parameters)


def _build_analytic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic.analytic_view(Store(spark, data_dir))


def _read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    store = Store(spark, data_dir)
    return [
        store.read(t) if t in STORE_TABLES else read_input(spark, data_dir, t)
        for t in tables
    ]


def _run_lookup_requests(
    store: Store, table: Table, requests: tuple[dict, ...]
) -> DataFrame:
    return union_all(
        lookups.query_table_page(store, table, **request).select(
            lit(request_no).alias("request_no"), "*"
        )
        for request_no, request in enumerate(requests, start=1)
    )
