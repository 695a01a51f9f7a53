"""Read and write RFC 4180 CSV files (UTF-8, comma-separated, with a header row).

Fields containing commas, quotes or line breaks are double-quoted, and embedded quotes are escaped by doubling.
Whitespace and backslashes are preserved. Empty fields are read as null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from meterworks.runtime import broadcast_if_small, materialise_to_parquet
from meterworks.schemas import COMPLAINTS, LINE_NO, TEXT, Field, Table

_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = _COMMON_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_READ_OPTIONS = _COMMON_OPTIONS | {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm[:ss]",
    "mode": "FAILFAST",
    # Both options are needed to validate each file's full header against the schema.
    "enforceSchema": False,
    "columnPruning": False,
}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none"
) -> None:
    """Write a directory of CSV files whose names sort in partition order."""
    df.write.options(**_WRITE_OPTIONS).mode(mode).csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or malformed record.

    ``multiline`` allows line breaks in quoted fields, but makes files unsplittable. With
    ``keep_empty_text``, a quoted empty field is read as an empty string rather than null.
    """
    null_marker = "\0" if keep_empty_text else ""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=multiline, nullValue=null_marker)
        .csv(path)
    )


def export_table(
    df: DataFrame, directory: str, table: Table, compression: str = "none"
) -> None:
    """Export a table with the source system's file name and header, ordered by ``line_no`` if it has one.

    Readers infer the ``compression`` codec, such as ``gzip``, from the file extension.
    """
    if LINE_NO in table.fields:
        df = df.orderBy(LINE_NO.name)
    export_df = df.select(
        *(
            col(field.name).alias(header)
            for header, field in _map_headers_to_fields(table).items()
        )
    )
    write_csv(export_df, f"{directory}/{table.csv_name}", compression=compression)


def import_table(
    spark: SparkSession, directory: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read a source CSV and rename its columns to match the table schema.

    Complaints contain free text and are always read in multiline mode. If the table has a ``line_no``,
    records are numbered from 1 across all files, in file name order.
    """
    fields_by_header = _map_headers_to_fields(table)
    schema = StructType(
        [StructField(header, field.type) for header, field in fields_by_header.items()]
    )
    df = read_csv(
        spark, f"{directory}/{table.csv_name}", schema, multiline or table == COMPLAINTS
    )
    if LINE_NO in table.fields:
        df = _with_line_numbers(df)
    return df.toDF(*table.columns)


def import_with_column_mapping(
    spark: SparkSession, directory: str, table: Table, mapping: Mapping[str, str]
) -> DataFrame:
    """Read an auxiliary CSV with custom headers. ``mapping`` maps source headers to table column names.

    Unmapped source columns are ignored, and missing table columns are filled with null.
    """
    path = f"{directory}/{table.csv_name}"
    multiline = table == COMPLAINTS
    headers = (
        spark.read.options(**_COMMON_OPTIONS, multiLine=multiline).csv(path).columns
    )
    if unknown := (mapping.keys() - headers) | (
        set(mapping.values()) - set(table.columns)
    ):
        raise ValueError(
            f"Cannot map {', '.join(sorted(unknown))}: {path} has {headers}, and we have {table.columns}"
        )
    types_by_header = {
        header: table.field(name).type for header, name in mapping.items()
    }
    schema = StructType(
        [StructField(header, types_by_header.get(header, TEXT)) for header in headers]
    )
    column_names = (
        mapping.get(header, f"_unused_{position}")
        for position, header in enumerate(headers)
    )
    return read_csv(spark, path, schema, multiline).toDF(*column_names).to(table.schema)


def _map_headers_to_fields(table: Table) -> dict[str, Field]:
    fields = [field for field in table.fields if field != LINE_NO]
    return dict(zip(table.csv_header.split(","), fields, strict=True))


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Number the records of a file scan without sorting or shuffling them.

    Each input split is read sequentially, so IDs are consecutive within a split. Only one summary row per
    split needs to be sorted to compute the number of preceding records.
    """
    split_key = ["_file", "_offset"]
    scanned_df = materialise_to_parquet(
        df.select(
            "*",
            col("_metadata.file_name").alias("_file"),
            col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_id"),
        ),
        compact=True,
    )
    splits_df = scanned_df.groupBy(*split_key).agg(
        count("*").alias("n_lines"), F.max("_id").alias("last_id")
    )
    last_line_no = F.sum("n_lines").over(Window.orderBy(*split_key))
    offsets_df = broadcast_if_small(
        splits_df.select(*split_key, (last_line_no - col("last_id")).alias("_shift"))
    )
    line_no = col("_id") + col("_shift")
    return scanned_df.join(offsets_df, split_key).select(
        line_no.alias(LINE_NO.name), *df.columns
    )
