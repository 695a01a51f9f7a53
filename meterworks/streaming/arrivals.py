"""Streaming source for incoming Parquet files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from meterworks.schemas import Table
from meterworks.sources.files import FileSystem


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory, oldest first."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no {path} for {table.name} to arrive in")
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Wrapping the name in a brace glob also allows a single file.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
