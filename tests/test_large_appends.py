"""Tests for appends too large for one task, simulated with synthetic readings and a lowered rows-per-file limit."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from meterworks.operators import parcels
from meterworks.schemas import CUSTOMERS, METERS, RAW_READINGS, READINGS
from meterworks.sources import parquet
from tests.helpers import ZONE, day, frame, measure_max_shuffle_rows, settings

ROWS = [
    (f"M{m}", day(n), Decimal(m * n) / 100, (ZONE, "Zoné")[m % 2])
    for m in range(100)
    for n in range(-2, 59)
]
EDGE_CASE_ROWS = [
    ("", date(1900, 1, 1), None, None),
    ("é", date(9999, 12, 31), Decimal("-999999.99"), ""),
    *ROWS[:9],
]


@pytest.fixture(autouse=True)
def small_files():
    with mock.patch.object(parquet, "ROWS_PER_FILE", 1000):
        yield


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_batched_repartition_routes_rows_to_target_partitions(spark):
    df = frame(spark, READINGS, [*ROWS, *EDGE_CASE_ROWS, (None,) * 4])
    partition_id = pmod(F.hash("meter_id"), lit(3))
    with (
        mock.patch.object(parcels, "CHUNK_BYTES", 20_000),
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}),
    ):
        repartitioned_df = parcels.repartition_in_batches(
            df.withColumn("part", partition_id), 4, "part"
        )
        assert measure_max_shuffle_rows(repartitioned_df) < len(ROWS) / 50
        assert counted(
            repartitioned_df.withColumn("part", spark_partition_id())
        ) == counted(df.withColumn("part", partition_id))
    assert repartitioned_df.schema == df.schema


def test_large_append_writes_sorted_files_of_bounded_size(spark, store):
    store.append(READINGS, frame(spark, READINGS, ROWS + EDGE_CASE_ROWS), "mine")
    assert counted(store.read(READINGS, label="mine")) == Counter(ROWS + EDGE_CASE_ROWS)
    files = list(Path(store.path(READINGS), "year_month=202501").glob("*.parquet"))
    assert len(files) == 4
    for file in files:
        sort_keys = [
            (row["zone_name"], row["read_on"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert len(sort_keys) < 1500 and sort_keys == sorted(sort_keys)


def test_incorrect_partition_sizes_do_not_drop_rows(spark, store):
    df = frame(spark, READINGS, ROWS + EDGE_CASE_ROWS)
    parquet.write_parquet(
        df, store.path(READINGS), READINGS, "append", sizes={202501: 1, 199901: 2500}
    )
    assert counted(store.read(READINGS)) == Counter(ROWS + EDGE_CASE_ROWS)
