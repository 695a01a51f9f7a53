import json
from datetime import datetime
from pathlib import Path

import pytest

from meterworks.reports import (
    analytic,
    consumption,
    dashboards,
    hourly,
    lookups,
    queries,
)
from meterworks.runtime import create_small_dataframe
from meterworks.schemas import (
    COMPLAINTS,
    CUSTOMERS,
    FRAUD_CASES,
    HOURLY_READINGS,
    INCIDENTS,
    METERS,
    READINGS,
    WEATHER,
)
from meterworks.sources.store import Store
from tests.helpers import (
    ZONE,
    customer,
    day,
    frame,
    meter,
    collect_sorted_tuples,
    write_tables,
)


def weather(offset):
    return day(offset), ZONE, 5, 1, 9, offset % 7


def make_single_meter_store(spark, data_dir, kwh_by_day, weather_days):
    tables = {
        CUSTOMERS: [customer("C")],
        METERS: [meter("M")],
        WEATHER: map(weather, weather_days),
        READINGS: [("M", day(offset), kwh, ZONE) for offset, kwh in kwh_by_day.items()],
    }
    return Store(spark, write_tables(data_dir, tables))


@pytest.mark.parametrize(
    ("n_days", "expected"), [(10, []), (11, [("electrique", 11, pytest.approx(1))])]
)
def test_correlation_requires_more_than_ten_days(spark, tmp_path, n_days, expected):
    store = make_single_meter_store(
        spark, tmp_path, {n: 3 + n % 7 for n in range(n_days)}, range(n_days)
    )
    totals_df = consumption.aggregate_daily_totals(
        analytic.analytic_view(store), "heating_type"
    )
    assert (
        collect_sorted_tuples(consumption.compute_heating_correlation(totals_df))
        == expected
    )


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    curve = [(19, 0.1), (19, 0.2), (8, 0.3), (3, None), (2, 0.25)]
    assert collect_sorted_tuples(
        hourly.peak_hour(
            create_small_dataframe(spark, curve, "hour_no int, mean_kwh double")
        )
    ) == [(8,)]


def test_operations_dashboard_writes_panels_and_formats_kpis(spark, tmp_path, outputs):
    store = make_single_meter_store(
        spark, tmp_path / "data", {0: 15, 190: 12}, [0, 190]
    )
    hourly_df = frame(spark, HOURLY_READINGS, [])
    incidents_df = frame(spark, INCIDENTS, [(None,) * 7] * 5)
    metrics_df = dashboards.operations(
        analytic.analytic_view(store), hourly_df, incidents_df, outputs
    )

    assert dict(
        collect_sorted_tuples(metrics_df.filter("panel = 'kpi'"), "label", "display")
    ) == {
        "peak_hour": "n/a",
        "winter_uplift_pct": "+25%",
        "electric_correlation": "n/a",
        "incidents_per_year": "2 incidents/year",
    }
    assert outputs.files.names_in(outputs.path("dashboards")) == [
        "demand_vs_hdd",
        "load_curve",
        "operations",
    ]


def test_unrated_complaint_is_included_in_percentage_but_not_in_mean(spark, outputs):
    channel_ratings = [("web", 1), ("web", 2), ("Web", 5), ("Web", None)]
    complaints_df = frame(
        spark,
        COMPLAINTS,
        [
            (1, "C", day(0), channel, rating, None)
            for channel, rating in channel_ratings
        ],
    )
    assert dict(
        collect_sorted_tuples(
            dashboards.customer_relations(complaints_df, outputs).dropna(),
            "label",
            "display",
        )
    ) == {
        "complaints": "4 complaints",
        "mean_rating": "2.7/5",
        "dissatisfied_pct": "50%",
        "Web": "2 complaints",
    }


def test_headlines_match_hand_computed_values(spark, tmp_path):
    winter, summer = range(6), range(190, 196)
    residential_readings = [
        ("M", day(n), 150_000 if n in winter else 100_000, ZONE)
        for n in (*winter, *summer)
    ]
    tables = {
        CUSTOMERS: [customer("C")],
        METERS: [
            meter("M"),
            ("plant", "C", ZONE, "industriel", 250, None, "communicant", None, "actif"),
        ],
        WEATHER: [
            (day(n), ZONE, 5, 1, 9, 12 if n in winter else 0)
            for n in (*winter, *summer)
        ],
        READINGS: residential_readings
        + [
            ("plant", read_on, 3 * kwh, ZONE)
            for _, read_on, kwh, _ in residential_readings
        ],
        HOURLY_READINGS: [
            ("M", datetime(2025, 1, 1, hour), kwh) for hour, kwh in ((7, 1), (19, 2))
        ],
        INCIDENTS: [(None,) * 7] * 7,
        FRAUD_CASES: [("M", None, None, None)] * 2,
        COMPLAINTS: [
            (1, "C", day(0), "web", rating, None) for rating in (1, 4, 4, None)
        ],
    }
    headlines_df = queries.dashboard_headlines(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(headlines_df, "dashboard", "label", "display") == [
        ("customer_relations", "complaints", "4 complaints"),
        ("customer_relations", "dissatisfied_pct", "25%"),
        ("customer_relations", "mean_rating", "3.0/5"),
        ("customer_relations", "web", "4 complaints"),
        ("finance", "annual_gwh", "3.0 GWh/year"),
        ("finance", "fraud_cases", "2 cases"),
        ("finance", "industrial_pct", "75%"),
        ("operations", "electric_correlation", "+1.00 (Pearson r)"),
        ("operations", "incidents_per_year", "3 incidents/year"),
        ("operations", "peak_hour", "19 h"),
        ("operations", "winter_uplift_pct", "+50%"),
    ]


def test_headlines_show_zero_or_na_for_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(
        queries.dashboard_headlines(spark, empty_dir).drop("panel")
    ) == [
        ("customer_relations", "complaints", 0, "0 complaints"),
        ("customer_relations", "dissatisfied_pct", None, "n/a"),
        ("customer_relations", "mean_rating", None, "n/a"),
        ("finance", "annual_gwh", 0, "0.0 GWh/year"),
        ("finance", "fraud_cases", 0, "0 cases"),
        ("finance", "industrial_pct", None, "n/a"),
        ("operations", "electric_correlation", None, "n/a"),
        ("operations", "incidents_per_year", 0, "0 incidents/year"),
        ("operations", "peak_hour", None, "n/a"),
        ("operations", "winter_uplift_pct", None, "n/a"),
    ]


@pytest.mark.parametrize(
    ("table", "arguments"),
    [
        (READINGS, {"zone": "val-nord"}),
        (WEATHER, {"zone": ""}),
        (WEATHER, {"start": day(1), "end": day(0)}),
        (READINGS, {"skip": -1}),
        (METERS, {"limit": 0}),
        (METERS, {"limit": 1001}),
        (METERS, {"start": day(0)}),
        (CUSTOMERS, {"zone": ZONE}),
    ],
)
def test_lookup_rejects_invalid_arguments(spark, small_dir, table, arguments):
    with pytest.raises(ValueError):
        lookups.query_table_page(Store(spark, small_dir), table, **arguments)


def test_zone_stats_break_peak_ties_by_latest_day(spark):
    readings_df = frame(
        spark,
        READINGS,
        [("M", day(n), kwh, ZONE) for n, kwh in enumerate([9, 9, 3, None])],
    )
    assert collect_sorted_tuples(lookups.zone_stats(readings_df, ZONE)) == [
        (ZONE, 21, 7, 9, day(1))
    ]
    assert collect_sorted_tuples(lookups.zone_stats(readings_df, "Rives-Sud")) == [
        ("Rives-Sud", 0, None, None, None)
    ]
    with pytest.raises(ValueError, match="Unknown zone"):
        lookups.zone_stats(readings_df, "Atlantis")


def test_bound_parameters_prevent_sql_injection(spark, small_dir):
    query = "WITH found AS (SELECT * FROM customers WHERE town = :town) SELECT count(*) FROM found -- how many"
    # The parameter value is a synthetic SQL injection payload.
    assert collect_sorted_tuples(
        lookups.run_select(Store(spark, small_dir), query, {"town": "x' OR '1'='1"})
    ) == [(0,)]


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW meters", "WITH m AS (FROM meters) INSERT INTO meters FROM m"],
)
def test_ad_hoc_sql_is_read_only(spark, empty_dir, statement):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        lookups.run_select(Store(spark, empty_dir), statement)
