"""Test that jobs over readings shuffle only the rows that must be co-located. All data is synthetic."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from meterworks import runtime
from meterworks.ingest import corrections
from meterworks.quality import integrity
from meterworks.reports.analytic import build_analytic
from meterworks.schemas import CUSTOMERS, METERS, RAW_READINGS, READINGS, WEATHER
from meterworks.sources import queries as sources
from tests.helpers import (
    ZONE,
    customer,
    day,
    frame,
    measure_max_shuffle_rows,
    meter,
    with_line_numbers,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    write_tables,
)

METER_IDS = [f"M{n}" for n in range(50)]
HISTORY = [(meter_id, day(n), 1, ZONE) for meter_id in METER_IDS for n in range(59)]
DELIVERY = with_line_numbers(
    [("M0", day(3), "error", ZONE), *((*row[:2], "1", ZONE) for row in HISTORY)]
)
SHUFFLE_ROW_LIMIT = len(HISTORY) // 10


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        CUSTOMERS: [customer("C")],
        METERS: map(meter, METER_IDS),
        WEATHER: [(day(n), ZONE, 5, 4, 6, 12) for n in range(59)],
        READINGS: HISTORY[:1],
        RAW_READINGS: DELIVERY,
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), tables)


@contextmanager
def few_bytes_checkpointed(spark):
    checkpoint_dir = Path(runtime.get_shared_dir(spark))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    yield
    assert sum(
        path.stat().st_size
        for path in set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
    ) < 20 * len(HISTORY)


def test_upsert_limits_shuffle_volume_when_corrections_exceed_broadcast_limit(
    spark, store
):
    store.append(METERS, frame(spark, METERS, map(meter, METER_IDS)))
    store.append(READINGS, frame(spark, READINGS, HISTORY))
    raw_df = frame(
        spark,
        RAW_READINGS,
        with_line_numbers(
            (meter_id, day(1), "7", ZONE) for meter_id in ("M1", "M2", "other")
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(runtime, "MAX_BROADCAST_ROWS", 1):
            changes_df = corrections.upsert_corrections(store, raw_df)
        assert measure_max_shuffle_rows(changes_df) < SHUFFLE_ROW_LIMIT
    assert collect_sorted_tuples(changes_df, "meter_id", "old_kwh", "new_kwh") == [
        ("M1", 1, 7),
        ("M2", 1, 7),
    ]
    assert store.read(READINGS).count() == len(HISTORY)


def test_flagging_first_occurrences_limits_shuffle_volume(spark, data_dir):
    lines_df = sources.csv_delivery_scan(spark, data_dir)
    assert measure_max_shuffle_rows(lines_df) < SHUFFLE_ROW_LIMIT
    assert (
        lines_df.count(),
        collect_sorted_tuples(lines_df.filter("NOT is_first"), "row_no"),
    ) == (len(DELIVERY), [(5,)])


def test_key_violation_check_limits_shuffle_volume(spark):
    raw_df = frame(spark, RAW_READINGS, [*DELIVERY, (0, None, day(1), "1", ZONE)])
    violations_df = integrity.find_key_violations(raw_df, RAW_READINGS)
    assert measure_max_shuffle_rows(violations_df) < SHUFFLE_ROW_LIMIT
    assert collect_sorted_tuples(
        violations_df, "key_text", "problem", "n_versions"
    ) == [("M0", "repeated", 2), (None, "null_key", 1)]


def test_orphans_are_counted_without_sort_or_broadcast(spark, data_dir):
    child_df, parent_df = (
        spark.read.parquet(f"{data_dir}/{table.name}.parquet")
        for table in (RAW_READINGS, METERS)
    )
    orphans_df = integrity.find_orphan_keys(
        child_df, parent_df.filter("meter_id != 'M1'"), "meter_id"
    )
    assert measure_max_shuffle_rows(orphans_df) < SHUFFLE_ROW_LIMIT
    assert collect_sorted_tuples(orphans_df) == [("M1", 59)]
    assert not any(
        operator in get_physical_plan(orphans_df) for operator in ("Sort", "Broadcast")
    )
