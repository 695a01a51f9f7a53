"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re
from datetime import date, datetime

import pytest

from meterworks.fraud import drop_rule
from meterworks.fraud.features import meter_profiles
from meterworks.quality import queries as quality
from meterworks.reports import hourly, lookups
from meterworks.reports import queries as reports
from meterworks.schemas import FRAUD_CASES, HOURLY_READINGS, RAW_READINGS, READINGS
from meterworks.sources.inputs import read_input
from meterworks.sources.store import Store, create_scratch_copy
from tests.helpers import LARGE_DATA_CONF, ZONE, frame, get_physical_plan, settings


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.fixture(scope="module")
def monthly_store(spark, small_dir):
    return create_scratch_copy(spark, small_dir)


def test_parameterised_sql_prunes_month_partitions(spark, monthly_store):
    plan = get_physical_plan(reports.parameterised_sql(spark, monthly_store.root))
    assert re.search(r"PartitionFilters: .*>= 202412.*<= 202502", plan)


def test_reconciliation_scans_only_partitions_with_hourly_readings(
    spark, monthly_store
):
    hourly_df = frame(
        spark, HOURLY_READINGS, [("M", datetime(2025, month, 1), 1) for month in (2, 7)]
    )
    plan = get_physical_plan(hourly.reconcile_with_daily(hourly_df, monthly_store))
    assert re.search(r"PartitionFilters: .*IN \(202502,202507\)", plan)


def test_lookup_prunes_partitions_pushes_down_filters_and_avoids_full_sort(
    monthly_store,
):
    page_df = lookups.query_table_page(
        monthly_store, READINGS, ZONE, date(2025, 1, 5), date(2025, 2, 5)
    )
    plan = get_physical_plan(page_df)
    assert re.search(r"PartitionFilters: .*>= 202501.*<= 202502", plan)
    assert re.search(
        rf"PushedFilters: .*EqualTo\(zone_name,{ZONE}\).*GreaterThanOrEqual\(read_on,2025-01-05\)",
        plan,
    )
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(page_df) == 0


def test_reports_prune_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<kwh:decimal(8,2)>" in get_physical_plan(
        reports.global_stats(spark, small_dir)
    )
    assert "ReadSchema: struct<customer_id:string>" in get_physical_plan(
        reports.demand_vs_hdd(spark, small_dir)
    )


def test_windows_and_aggregates_per_meter_share_a_shuffle(spark, small_dir):
    readings_df = Store(spark, small_dir).read(READINGS)
    with settings(spark, LARGE_DATA_CONF):
        assert count_shuffles(meter_profiles(readings_df)) == 1
        assert (
            count_shuffles(
                drop_rule.find_early_alerts(
                    readings_df, read_input(spark, small_dir, FRAUD_CASES)
                )
            )
            == 2
        )


@pytest.mark.parametrize(
    "query",
    [
        quality.check_violations,
        quality.daily_completeness,
        reports.descriptive_analyses,
        reports.incident_load_exposure,
        reports.zone_service_quality,
        reports.consumption_intensity,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_cross_joins_python_udfs_and_in_memory_medians(
    spark, small_dir, query
):
    assert not re.search(
        r"Cartesian|NestedLoop|Python|InPandas|percentile\(",
        get_physical_plan(query(spark, small_dir)),
    )
