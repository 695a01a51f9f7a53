"""Helpers for building small test tables and comparing results."""

import io
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from meterworks.forecast.features import FEATURES
from meterworks.schemas import (
    RAW_TABLE_BY_STORE_TABLE,
    SIDE_TABLES,
    STORE_TABLES,
    Table,
)

ZONE = "Val-Nord"
ALL_TABLES = (*STORE_TABLES, *RAW_TABLE_BY_STORE_TABLE.values(), *SIDE_TABLES)

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(offset)


def customer(customer_id: str | None) -> tuple:
    """Build a customer row with the given ID and valid values for all other fields."""
    return customer_id, "particulier", "Town", "01000", None, None, None


def meter(meter_id: str, customer_id: str = "C", zone: str = ZONE) -> tuple:
    """Build a row for an active residential meter."""
    return (
        meter_id,
        customer_id,
        zone,
        "residentiel",
        6,
        "electrique",
        "communicant",
        None,
        "actif",
    )


def with_line_numbers(rows: Iterable[Sequence]) -> list[tuple]:
    """Prefix each row with its 1-based line number, matching the raw delivery format."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (fraud, non-fraud) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the mean precision, using each fraud case's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def recall_at(scored_pdf: pd.DataFrame, k: int) -> float:
    top_k = scored_pdf.sort_values(
        ["fraud_score", "meter_id"], ascending=[False, True]
    ).head(k)
    return top_k.is_fraud.sum() / scored_pdf.is_fraud.sum()


def predict_least_squares(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Fit ordinary least squares with NumPy and predict ``mwh`` for the test set."""

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(float)])

    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf), train_pdf.mwh.to_numpy(float), rcond=None
        )[0]
    )


def mape_pct(actual_pdf: pd.DataFrame, forecast: Sequence[float]) -> float:
    return 100 * np.abs(forecast / actual_pdf.mwh - 1).mean()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Execute the query and return the row count of the largest shuffle in its plan."""
    df.collect()
    return max(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
            ),
        )
    )


@contextmanager
def stop_at_call(owner, method: str, call_no: int) -> Iterator[None]:
    """Inject a failure into call ``call_no`` (1-based) of the method and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise InterruptedError("stopped by the test")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the table's schema. Decimal columns also accept ints and floats."""

    def coerce_value(field, value):
        return (
            Decimal(str(value))
            if isinstance(field.type, DecimalType) and value is not None
            else value
        )

    records = [
        {
            f.name: coerce_value(f, value)
            for f, value in zip(table.fields, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            diff_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(diff_idx, 1).to_pylist()} should be {expected.slice(diff_idx, 1).to_pylist()}"
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
