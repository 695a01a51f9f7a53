"""Store initialisation and registration of its tables and comments in the Spark catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from meterworks.operators.joins import union_all
from meterworks.schemas import STORE_TABLES, Table
from meterworks.sources.parquet import MONTH_COLUMN
from meterworks.sources.store import Store

DEFAULT_DATABASE = "meterworks"


def initialise_store(
    store: Store, source: Store | None = None, database: str = DEFAULT_DATABASE
) -> None:
    """Drop and recreate the four store tables, then load them from ``source`` if provided."""
    spark = store.spark
    if source is not None:
        if source.files.absolute(source.root) == store.files.absolute(store.root):
            raise ValueError("A store cannot be recreated from itself")
        require_tables(source)

    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    store.clear()
    for table in STORE_TABLES:
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)",
            {"name": f"{database}.{table.name}"},
        )
        _register_table(store, table, database)
    require_tables(store, database)

    if source is not None:
        store.copy_from(source)
    for table in STORE_TABLES:
        spark.catalog.refreshTable(f"{database}.{table.name}")


def require_tables(store: Store, database: str | None = None) -> None:
    """Raise unless all four tables exist in the store and, if ``database`` is given, in the catalog."""
    catalog = store.spark.catalog
    missing = [
        table.name
        for table in STORE_TABLES
        if not store.has(table)
        or (database and not catalog.tableExists(f"{database}.{table.name}"))
    ]
    if missing:
        raise FileNotFoundError(
            f"The store {store.root} lacks these tables: {', '.join(missing)}"
        )


def build_column_inventory(store: Store) -> DataFrame:
    """List every store column with its ordinal position, table row count and non-null count."""
    return union_all(
        _profile_columns(table.name, store.read(table)) for table in STORE_TABLES
    )


def _register_table(store: Store, table: Table, database: str) -> None:
    """Register an external table. Month partitions are discovered from its directories and need no maintenance."""
    store.spark.catalog.createTable(
        f"{database}.{table.name}",
        path=store.files.absolute(store.path(table)),
        source="parquet",
        schema=(
            table.commented_schema.add(MONTH_COLUMN, "integer")
            if table.monthly_by
            else table.commented_schema
        ),
        description=table.comment,
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            count("*").alias("n_rows"),
            count(name).alias("n_filled"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))
