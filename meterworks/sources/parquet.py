"""Read and write Parquet tables with their declared schemas. Long time series are partitioned by month."""

import math
import secrets
from collections.abc import Callable, Collection, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from meterworks.functions.calendar import year_month
from meterworks.operators.parcels import repartition_in_batches
from meterworks.runtime import (
    MAX_BROADCAST_ROWS,
    checkpoint,
    disable_broadcast,
    create_small_dataframe,
)
from meterworks.schemas import Table

# Month partition column. It is exposed only to SQL; the readers here accept a filter on it.
MONTH_COLUMN = "year_month"

# File name prefix used when the writer does not specify a label.
DEFAULT_FILE_LABEL = "part"

# About 200 MB of readings, small enough for one task to sort in memory.
ROWS_PER_FILE = 2_000_000

# Maximum number of files per month that one task sends rows to. Limiting fan-out keeps shuffle batches large.
_FILES_PER_TASK = 16


def read_parquet(
    spark: SparkSession,
    path: str,
    table: Table,
    months: Column | None = None,
    label: str | None = None,
) -> DataFrame:
    """Read a Parquet table, optionally pruning partitions and files.

    ``months`` is a filter on ``MONTH_COLUMN``, and ``label`` selects files written with that name prefix.
    """
    df = spark.read.schema(table.schema).parquet(path)
    if label is not None:
        df = df.filter(col("_metadata.file_name").startswith(f"{label}-"))
    if months is not None and table.monthly_by:
        df = with_month_column(df, table).filter(months)
    return df.select(*table.columns)


def with_month_column(df: DataFrame, table: Table) -> DataFrame:
    """Derive ``MONTH_COLUMN`` for a monthly table if it is missing, as it is for unpartitioned files."""
    if table.monthly_by and MONTH_COLUMN not in df.columns:
        return df.withColumn(MONTH_COLUMN, year_month(table.monthly_by))
    return df


def write_parquet(
    rows: DataFrame,
    path: str,
    table: Table,
    mode: str,
    label: str = DEFAULT_FILE_LABEL,
    sizes: Mapping[int, int] | None = None,
) -> None:
    """Write rows with the table's declared schema and partitioning, prefixing file names with ``label``.

    Rebalancing coalesces small month partitions and splits large ones into evenly sized files. Rows in each file
    are sorted by zone and day so that lookups skip most row groups. For large inputs, passing ``sizes`` from
    ``count_rows_by_month`` sizes the files by row count instead and shuffles the rows in compressed batches.
    """
    typed_df = rows.selectExpr(
        *(
            f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}"
            for f in table.fields
        )
    )
    typed_df = typed_df.to(table.commented_schema)
    if table.monthly_by:
        output_df = _repartition_for_write(
            typed_df.withColumn(MONTH_COLUMN, year_month(table.monthly_by)),
            table,
            sizes or {},
        )
        writer = output_df.sortWithinPartitions(
            MONTH_COLUMN, "zone_name", table.monthly_by
        ).write.partitionBy(MONTH_COLUMN)
    else:
        writer = typed_df.write
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.output.basename": label,
        # With the default attempt ID, this job would also commit files left behind by a killed job.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    writer.options(**options).mode(mode).parquet(path)


def count_rows_by_month(rows: DataFrame, table: Table) -> dict[int, int]:
    """Return the row count per month, or an empty dict if the table is not partitioned by month."""
    if not table.monthly_by:
        return {}
    return dict(
        rows.groupBy(year_month(table.monthly_by).alias(MONTH_COLUMN))
        .count()
        .dropna()
        .collect()
    )


def get_distinct_months(rows: DataFrame, table: Table) -> list[int]:
    """Return the sorted distinct months in ``rows``. The list is bounded by the date range, not the row count."""
    months_df = (
        rows.select(year_month(table.monthly_by).alias(MONTH_COLUMN))
        .dropna()
        .distinct()
    )
    return sorted(row[MONTH_COLUMN] for row in months_df.collect())


def month_partition_filter(months: Collection[int]) -> Column:
    """Build a partition filter for the given months."""
    return col(MONTH_COLUMN).isin(list(months))


def read_candidate_keys(
    rows: DataFrame, table: Table, read_partitions: Callable[[Column], DataFrame]
) -> DataFrame:
    """Read the existing keys of a monthly table that could conflict with ``rows``.

    ``read_partitions`` reads the months matching a filter. Keys whose (meter, month) pair is not in ``rows`` are
    dropped during the scan, so the downstream join scales with the input size. This is skipped if there are too
    many pairs to broadcast, since the input then covers a large share of those partitions anyway.
    """
    month = year_month(table.monthly_by)
    pair_hash = xxhash64(table.text_key, month)
    pairs_df = checkpoint(
        rows.select(month.alias(MONTH_COLUMN), pair_hash.alias("pair"))
        .dropna()
        .distinct()
    )
    pair_counts = dict(pairs_df.groupBy(MONTH_COLUMN).count().collect())
    keys_df = read_partitions(month_partition_filter(sorted(pair_counts))).select(
        *table.key
    )
    if sum(pair_counts.values()) <= MAX_BROADCAST_ROWS:
        keys_df = keys_df.join(
            broadcast(pairs_df), pair_hash == col("pair"), "left_semi"
        )
    return disable_broadcast(keys_df)


def _repartition_for_write(
    rows: DataFrame, table: Table, sizes: Mapping[int, int]
) -> DataFrame:
    """Repartition rows for writing. Rows whose month is missing from ``sizes`` go to the first partition."""
    if sum(sizes.values()) <= ROWS_PER_FILE:
        return rows.hint("rebalance", MONTH_COLUMN)
    file_counts = [math.ceil(n_rows / ROWS_PER_FILE) for n_rows in sizes.values()]
    *offsets, n_partitions = accumulate(file_counts, initial=0)
    layout_df = create_small_dataframe(
        rows.sparkSession,
        zip(sizes, offsets, file_counts, strict=True),
        f"{MONTH_COLUMN} int, _first int, _n int",
    )
    bucket = spark_partition_id() * _FILES_PER_TASK + pmod(
        F.hash(table.text_key), lit(_FILES_PER_TASK)
    )
    partition_id = zeroifnull(col("_first") + bucket % col("_n")).alias("_part")
    assigned_df = rows.join(broadcast(layout_df), MONTH_COLUMN, "left").select(
        *rows.columns, partition_id
    )
    return repartition_in_batches(assigned_df, n_partitions, "_part")
