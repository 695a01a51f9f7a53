"""Read source deliveries and auxiliary files from Parquet or CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterworks.schemas import RAW_TABLE_BY_STORE_TABLE, STORE_TABLES, Table
from meterworks.sources.csv_files import import_table
from meterworks.sources.files import FileSystem
from meterworks.sources.parquet import read_parquet

# Raw input DataFrames, keyed by target store table.
Delivery = dict[Table, DataFrame]


def read_input(
    spark: SparkSession, input_dir: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``, falling back to the table's CSV file if it is missing."""
    fs = FileSystem(spark, input_dir)
    parquet_path = f"{input_dir}/{table.name}.parquet"
    if fs.exists(parquet_path):
        return read_parquet(spark, parquet_path, table)
    if table.csv_name and fs.exists(f"{input_dir}/{table.csv_name}"):
        return import_table(spark, input_dir, table, multiline)
    raise FileNotFoundError(
        f"Found no {table.name} table, as Parquet or CSV, in {input_dir}"
    )


def read_delivery(
    spark: SparkSession,
    input_dir: str,
    tables: Iterable[Table] = STORE_TABLES,
    multiline: bool = False,
) -> Delivery:
    """Read the raw input for each of the given store tables."""
    return {
        table: read_input(spark, input_dir, RAW_TABLE_BY_STORE_TABLE[table], multiline)
        for table in tables
    }
