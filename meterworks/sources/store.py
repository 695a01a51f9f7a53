"""Parquet store for the customers, meters, weather and readings tables, under one root directory."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from meterworks.runtime import (
    run_concurrently,
    create_scratch_dir,
    create_small_dataframe,
    generate_unique_name,
)
from meterworks.schemas import STORE_TABLES, Table
from meterworks.sources.files import FileSystem
from meterworks.sources.parquet import (
    MONTH_COLUMN,
    DEFAULT_FILE_LABEL,
    count_rows_by_month,
    read_parquet,
    with_month_column,
    write_parquet,
)


class Store:
    """Parquet tables stored at ``<root>/<name>.parquet``. Only one job may write at a time.

    Parquet does not enforce constraints, so add rows through ``meterworks.ingest``, which validates them first.
    The store never deletes data: directories replaced by a rewrite are archived under ``_retired``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        # Holds per-load counts, rejected rows, corrected values and the streaming ingestion checkpoint.
        self.history = f"{self.root}/history"
        self._pending = f"{self.root}/_pending"

    def path(self, table: Table) -> str:
        return f"{self.root}/{_get_table_dir_name(table)}"

    def has(self, table: Table) -> bool:
        return self.files.exists(self.path(table))

    def read(
        self, table: Table, month_filter: Column | None = None, label: str | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to partitions matching ``month_filter`` and files with ``label``."""
        self._require_no_rewrite()
        return read_parquet(self.spark, self.path(table), table, month_filter, label)

    def read_with_month(self, table: Table) -> DataFrame:
        """Read a table, including ``year_month`` for monthly tables to allow partition pruning."""
        self._require_no_rewrite()
        return with_month_column(
            self.spark.read.schema(table.schema).parquet(self.path(table)), table
        )

    def read_or_empty(
        self, table: Table, month_filter: Column | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist. Other errors propagate."""
        return self.read(table, month_filter) if self.has(table) else self.empty(table)

    def empty(self, table: Table) -> DataFrame:
        return create_small_dataframe(self.spark, [], table.schema.toDDL())

    def append(
        self,
        table: Table,
        df: DataFrame,
        label: str = DEFAULT_FILE_LABEL,
        bounded_by: DataFrame | None = None,
    ) -> None:
        """Append rows to a table, prefixing file names with ``label`` to identify the job that wrote them.

        For monthly tables, rows are counted first to size the output files. If ``df`` is expensive to compute, pass
        a materialised DataFrame with at least as many rows per month as ``bounded_by`` to count that instead.
        """
        write_parquet(
            df,
            self.path(table),
            table,
            "append",
            label,
            count_rows_by_month(bounded_by or df, table),
        )

    def copy_from(
        self, source: "Store", tables: Iterable[Table] = STORE_TABLES
    ) -> None:
        """Append all rows from another store's tables without validation."""
        run_concurrently(
            self.spark,
            *(partial(self.append, table, source.read(table)) for table in tables),
        )

    def rewrite(
        self, table: Table, df: DataFrame, months: Collection[int] | None = None
    ) -> None:
        """Overwrite the table, or only the given month partitions, with ``df``, which may read from that table.

        The new data is written to a staging directory and committed with a single rename. After the commit,
        ``recover`` can always complete the rewrite, so an interruption at any point loses no data.
        """
        self.recover()
        table_dir = _get_table_dir_name(table)
        subdirs = (
            [table_dir]
            if months is None
            else [f"{table_dir}/{MONTH_COLUMN}={month}" for month in months]
        )
        staging_dir = f"{self.root}/_staged/{generate_unique_name()}"
        write_parquet(df, f"{staging_dir}/new/{table_dir}", table, "errorifexists")
        for subdir in subdirs:
            self.files.make_folder(f"{staging_dir}/new/{subdir}")
        self.files.write_text(f"{staging_dir}/folders.txt", "\n".join(subdirs))
        self.files.move(staging_dir, self._pending)
        self.recover()

    def recover(self) -> None:
        """Complete any committed rewrite by swapping in its directories. Every job that writes calls this first."""
        if not self.files.exists(self._pending):
            return
        for subdir in self.files.read_text(f"{self._pending}/folders.txt").splitlines():
            new_path = f"{self._pending}/new/{subdir}"
            live_path = f"{self.root}/{subdir}"
            if self.files.exists(new_path):
                if self.files.exists(live_path):
                    self.files.move(live_path, f"{self._pending}/old/{subdir}")
                self.files.move(new_path, live_path)
        self._retire(self._pending)

    def clear(self) -> None:
        """Reset the store to four empty tables and no history."""
        for table in reversed(STORE_TABLES):
            self.rewrite(table, self.empty(table))
        if self.files.exists(self.history):
            self._retire(self.history)

    def leftovers(self) -> list[str]:
        """List directories of replaced or uncommitted data. No job reads them, so they are safe to delete."""
        parent_dirs = (f"{self.root}/_retired", f"{self.root}/_staged")
        return [
            f"{parent_dir}/{name}"
            for parent_dir in parent_dirs
            for name in self.files.names_in(parent_dir)
        ]

    def _require_no_rewrite(self) -> None:
        if self.files.exists(self._pending):
            raise RuntimeError(
                f"A rewrite of {self.root} is unfinished; wait for it or run its job again"
            )

    def _retire(self, directory: str) -> None:
        self.files.move(directory, f"{self.root}/_retired/{generate_unique_name()}")


def create_scratch_copy(
    spark: SparkSession, root: str, tables: Iterable[Table] = STORE_TABLES
) -> Store:
    """Copy tables to a scratch store so that changes can be tested without modifying the original."""
    source = Store(spark, root)
    target = Store(spark, create_scratch_dir(spark, "store"))
    target.copy_from(source, filter(source.has, tables))
    return target


def _get_table_dir_name(table: Table) -> str:
    return f"{table.name}.parquet"
