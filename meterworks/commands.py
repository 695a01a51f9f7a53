"""CLI command implementations.

Each function in ``COMMANDS`` is a subcommand. Its docstring is the help text, and each parameter maps to the
option of the same name in ``meterworks.cli``. If a command returns a DataFrame, the CLI prints it.
"""

from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterworks.forecast.evaluation import export_forecast
from meterworks.forecast.features import (
    TRAIN_TEST_CUTOFF,
    build_demand_series,
    build_forecast_features,
)
from meterworks.fraud.anomalies import export_anomalies
from meterworks.fraud.features import (
    export_features,
    build_labelled_features,
    build_meter_features,
)
from meterworks.fraud.forest import forest_scores
from meterworks.fraud.suspects import export_suspects
from meterworks.fraud.training import folded_inputs
from meterworks.ingest.corrections import upsert_corrections
from meterworks.ingest.deletion import cascade_delete
from meterworks.ingest.load import load_delivery
from meterworks.operators.paging import DEFAULT_PAGE_SIZE
from meterworks.plans.publishing import publish_models
from meterworks.plans.refresh import daily_refresh
from meterworks.plans.scoring import forecast_next_day, score_fleet
from meterworks.reports import analytic, consumption, dashboards, lookups
from meterworks.reports.analytic_refresh import refresh_analytic
from meterworks.runtime import create_small_dataframe
from meterworks.schemas import (
    COMPLAINTS,
    FRAUD_CASES,
    METERS,
    RAW_READINGS,
    READINGS,
    SIDE_TABLES,
    STORE_TABLES,
    WEATHER,
    Table,
    with_source_names,
)
from meterworks.sources import catalog
from meterworks.sources.csv_files import import_with_column_mapping, read_csv
from meterworks.sources.database import Database
from meterworks.sources.inputs import read_delivery, read_input
from meterworks.sources.outputs import Outputs
from meterworks.sources.registry import DEFAULT_VERSION
from meterworks.sources.store import Store
from meterworks.streaming.arrivals import read_file_stream
from meterworks.streaming.ingestion import ingest_readings
from meterworks.streaming.live_results import STREAMING_JOBS

_QUERY_PACKAGES = (
    "sources",
    "ingest",
    "quality",
    "reports",
    "fraud",
    "forecast",
    "plans",
    "streaming",
)


def init_store(
    store: Store, source: Store | None = None, database: str = catalog.DEFAULT_DATABASE
) -> DataFrame:
    """Drop and recreate the four store tables, optionally populating them from another store."""
    catalog.initialise_store(store, source, database)
    return catalog.build_column_inventory(store)


def load(
    delivery: str,
    store: Store,
    tables: Sequence[Table] = STORE_TABLES,
    strict: bool = False,
    multiline: bool = False,
) -> None:
    """Load a delivery's new, valid rows into the store. Idempotent and safe to rerun after an interruption."""
    load_delivery(
        store, read_delivery(store.spark, delivery, tables, multiline), strict
    )


def correct(delivery: str, store: Store, multiline: bool = False) -> DataFrame:
    """Upsert a delivery's readings as corrections, overwriting stored values."""
    changes = upsert_corrections(
        store, read_input(store.spark, delivery, RAW_READINGS, multiline)
    )
    return changes.groupBy("change_type").count()


def delete(
    store: Store, customer_ids: str | None = None, meter_ids: str | None = None
) -> None:
    """Delete customers and meters, cascading to all dependent rows."""
    customers = (
        read_csv(store.spark, customer_ids, "customer_id string")
        if customer_ids
        else None
    )
    meters = read_csv(store.spark, meter_ids, "meter_id string") if meter_ids else None
    cascade_delete(store, customers, meters)


def leftovers(store: Store) -> DataFrame:
    """List directories that still contain deleted or replaced rows. To purge, remove them while no job is writing."""
    return create_small_dataframe(
        store.spark, [(path,) for path in store.leftovers()], "folder string"
    )


def to_database(
    store: Store,
    url: str,
    properties: str | None = None,
    tables: Sequence[Table] = STORE_TABLES,
    source_names: bool = False,
    create: bool = False,
) -> None:
    """Append store rows to a relational database, skipping rows that already exist."""
    database = _create_database(store.spark, url, properties)
    for table in tables:
        db_table = with_source_names(table) if source_names else table
        if create:
            database.create_table(db_table)
        database.append(db_table, store.read(table).toDF(*db_table.columns))


def from_database(
    store: Store,
    url: str,
    properties: str | None = None,
    tables: Sequence[Table] = STORE_TABLES,
    source_names: bool = False,
) -> None:
    """Overwrite the store's tables with data from a relational database."""
    database = _create_database(store.spark, url, properties)
    for table in tables:
        db_table = with_source_names(table) if source_names else table
        store.rewrite(table, database.read(db_table).toDF(*table.columns))


def build_analytic(
    store: Store, out: Outputs, incremental: bool = False, repair: bool = False
) -> None:
    """Build the analytic table in full, or append only its missing rows."""
    if incremental or repair:
        refresh_analytic(store, out, repair)
    else:
        analytic.build_analytic(store, out)


def describe(out: Outputs) -> DataFrame:
    """Show the five descriptive summaries of the saved analytic table."""
    return consumption.compute_descriptive_stats(
        analytic.read_analytic_table(out)
    ).orderBy("section", "label")


def build_dashboards(
    side_files: str,
    out: Outputs,
    years: int = dashboards.YEARS,
    complaint_columns: Sequence[str] = (),
) -> DataFrame:
    """Write the three dashboards from the saved analytic table and show their KPIs."""

    def read_side_table(table: Table) -> DataFrame:
        if table == COMPLAINTS and complaint_columns:
            return import_with_column_mapping(
                out.spark, side_files, table, _parse_key_value_pairs(complaint_columns)
            )
        return read_input(out.spark, side_files, table)

    tables = {table: read_side_table(table) for table in SIDE_TABLES}
    return dashboards.publish_dashboards(
        analytic.read_analytic_table(out), tables, out, years
    )


def fraud_features(store: Store, side_files: str, out: Outputs) -> None:
    """Write each meter's features and label."""
    export_features(store, _read_fraud_cases(store, side_files), out)


def fraud_anomalies(store: Store, side_files: str, out: Outputs) -> None:
    """Write each meter's anomaly score."""
    export_anomalies(
        build_labelled_features(store, _read_fraud_cases(store, side_files)), out
    )


def fraud_suspects(store: Store, side_files: str, out: Outputs) -> DataFrame:
    """Write and show the meters to inspect."""
    features_df = build_labelled_features(store, _read_fraud_cases(store, side_files))
    return export_suspects(features_df, forest_scores(folded_inputs(features_df)), out)


def forecast(
    out: Outputs, cutoff: date = TRAIN_TEST_CUTOFF, model: str = "linear"
) -> None:
    """Write forecast and actual demand from the cutoff date onwards, using the saved analytic table."""
    export_forecast(
        build_forecast_features(build_demand_series(analytic.read_analytic_table(out))),
        out,
        cutoff,
        model,
    )


def publish(
    store: Store,
    side_files: str,
    out: Outputs,
    version: str = DEFAULT_VERSION,
    cutoff: date = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Evaluate, refit and save the fraud and demand models, and write their model card."""
    daily_df = build_forecast_features(
        build_demand_series(analytic.analytic_view(store))
    )
    return publish_models(
        build_labelled_features(store, _read_fraud_cases(store, side_files)),
        daily_df,
        out,
        version,
        cutoff,
    )


def refresh(
    store: Store,
    side_files: str,
    out: Outputs,
    version: str = DEFAULT_VERSION,
    cutoff: date = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Rebuild the analytic table, fraud features, suspects, forecast and models in one run."""
    return daily_refresh(
        store, _read_fraud_cases(store, side_files), out, version, cutoff
    )


def score(store: Store, out: Outputs, version: str = DEFAULT_VERSION) -> DataFrame:
    """Score the fleet with the published fraud model and write the flagged meters."""
    features_df = build_meter_features(store.read(READINGS), store.read(METERS))
    return score_fleet(features_df, out, version).groupBy("needs_review").count()


def next_day(store: Store, out: Outputs, version: str = DEFAULT_VERSION) -> DataFrame:
    """Forecast demand for the day after the latest readings, using the published model."""
    return forecast_next_day(
        build_demand_series(analytic.analytic_view(store)),
        store.read(WEATHER),
        out,
        version,
    )


def page(
    store: Store,
    table: Table,
    zone: str | None = None,
    start: date | None = None,
    end: date | None = None,
    skip: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Show one page of a store table."""
    return lookups.query_table_page(store, table, zone, start, end, skip, limit)


def stats(store: Store, zone: str | None = None) -> DataFrame:
    """Show energy statistics for the whole store or a single zone."""
    readings = store.read(READINGS)
    return (
        lookups.compute_global_stats(readings)
        if zone is None
        else lookups.zone_stats(readings, zone)
    )


def sql(
    store: Store,
    select: str,
    parameters: Sequence[str] = (),
    out: Outputs | None = None,
) -> DataFrame:
    """Run a SELECT query against the store, saving the full result if an output directory is given."""
    result_df = lookups.run_select(store, select, _parse_key_value_pairs(parameters))
    return out.save_parquet("select", result_df) if out else result_df


def stream_load(
    arrivals: str,
    store: Store,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream readings into the store as new files arrive."""
    readings_stream = read_file_stream(
        store.spark, arrivals, RAW_READINGS, files_per_batch
    )
    ingest_readings(readings_stream, store, every).awaitTermination()


def stream(
    result: str,
    arrivals: str,
    store: Store,
    out: Outputs,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job that updates its result as new files arrive."""
    return STREAMING_JOBS[result].run(
        arrivals, store, out.path(f"live/{result}"), every, files_per_batch
    )


def report(name: str, data: Store, out: Outputs | None = None) -> DataFrame:
    """Run a named report on a data directory without modifying it, and optionally save the result."""
    result_df = discover_queries()[name](data.spark, data.root)
    return out.save_parquet(f"reports/{name}", result_df) if out else result_df


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"meterworks.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_fraud_cases(store: Store, side_files: str) -> DataFrame:
    return read_input(store.spark, side_files, FRAUD_CASES)


def _create_database(spark: SparkSession, url: str, properties: str | None) -> Database:
    lines = Path(properties).read_text("utf-8").splitlines() if properties else []
    return Database(
        spark, url, _parse_key_value_pairs([line for line in lines if line.strip()])
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise ValueError(
            "Parameters, properties and columns must be written as name=value"
        )
    return dict(pair.split("=", 1) for pair in pairs)


COMMANDS = (
    *(init_store, load, correct, delete, leftovers, to_database, from_database),
    *(build_analytic, describe, build_dashboards),
    *(fraud_features, fraud_anomalies, fraud_suspects, forecast),
    *(publish, refresh, score, next_day),
    *(page, stats, sql, stream_load, stream, report),
)
