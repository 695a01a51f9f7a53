"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pytest import approx

from meterworks.quality import queries as quality
from meterworks.reports import queries as reports
from tests.helpers import (
    ALL_TABLES,
    ZONE,
    customer,
    day,
    meter,
    with_line_numbers,
    collect_sorted_tuples,
    write_tables,
)

SOUTH_ZONE = "Rives-Sud"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on tables passed by name; all other tables are empty."""

    def run_report(query, **tables):
        data_dir = write_tables(
            tmp_path, {table: tables.get(table.name, []) for table in ALL_TABLES}
        )
        return collect_sorted_tuples(query(spark, data_dir))

    return run_report


def timestamp_at(hour, minute=0):
    return datetime(2025, 1, 1, hour, minute)


def with_terminated_status(row):
    return *row[:-1], "resilie"


def with_install_date(row, installed_on):
    return *row[:-2], installed_on, row[-1]


def make_customer_row(customer_id, joined_on=None, household_size=None, area_m2=None):
    return *customer(customer_id)[:4], joined_on, household_size, area_m2


def make_weather_rows(zone, hdd_values):
    return [(day(n), zone, 5, 1, 9, hdd) for n, hdd in enumerate(hdd_values)]


def history(meter_id, kwh_values, zone=ZONE):
    return [(meter_id, day(n), kwh, zone) for n, kwh in enumerate(kwh_values)]


def make_incident_row(
    incident_id, started_at, minutes, zone=ZONE, affected_meters=None
):
    return incident_id, started_at, minutes, zone, None, affected_meters, None


def test_incident_exposure_prorates_hourly_load_with_exclusive_end(run):
    actual = run(
        reports.incident_load_exposure,
        meters=[meter("M"), meter("N")],
        hourly_readings=[
            ("M", timestamp_at(8), 4),
            ("M", timestamp_at(8, 3), 6),
            ("N", timestamp_at(8), 2),
            ("M", timestamp_at(9), 20),
            ("M", timestamp_at(10), -1),
        ],
        incidents=[
            *[make_incident_row("across", timestamp_at(8, 30), 45)] * 2,
            make_incident_row("exact", timestamp_at(8), 60),
            make_incident_row("instant", timestamp_at(8), 0),
            make_incident_row("silent", timestamp_at(10), 60),
        ],
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        ("across", 2, 8 / 2 + 20 / 4),
        ("exact", 1, 8),
        ("silent", 0, 0),
    ]


def test_complaint_is_counted_once_per_customer_zone(run):
    assert run(
        reports.zone_service_quality,
        meters=[meter("M"), meter("N"), meter("S", zone=SOUTH_ZONE)],
        incidents=[
            *[make_incident_row("a", timestamp_at(8), 30, ZONE, 5)] * 2,
            make_incident_row("b", timestamp_at(9), 10),
            make_incident_row("c", timestamp_at(9), 1, "?", 1),
        ],
        complaints=[
            (complaint_id, "C", day(30), "web", rating, None)
            for complaint_id, rating in ((1, 2), (1, 2), (2, None))
        ],
    ) == [(SOUTH_ZONE, day(0), 0, 2, 0, 2), (ZONE, day(0), 2, 2, 30 * 5 / 2, 2)]


def test_completeness_starts_at_install_date_and_counts_zero_readings(run):
    assert run(
        quality.daily_completeness,
        meters=[
            meter("M"),
            with_install_date(meter("new"), day(1)),
            with_terminated_status(meter("gone")),
        ],
        readings=history("M", [0, None], SOUTH_ZONE)
        + history("new", [5, 5])
        + history("gone", [1, 1])
        + history("?", [1]),
    ) == [(ZONE, day(0), 1, 1, 1), (ZONE, day(1), 2, 1, 0.5)]


def test_gaps_are_missing_dates_between_readings_not_null_values(run):
    readings = [("M", day(n), None, ZONE) for n in (-2, 0, 1, 5)] + [
        ("N", day(9), 1, ZONE)
    ]
    assert run(quality.reading_gaps, readings=readings) == [
        ("M", day(-1), day(-1), 1),
        ("M", day(2), day(4), 3),
    ]


def test_intensity_sums_meter_means_and_requires_positive_divisor(run):
    assert run(
        reports.consumption_intensity,
        customers=[
            make_customer_row("A", None, 2, 10),
            make_customer_row("B", None, 0, 2),
            make_customer_row("C", None, None, 0),
            make_customer_row("mute"),
        ],
        meters=[
            meter("A1", "A"),
            with_terminated_status(meter("A2", "A")),
            meter("B1", "B"),
            meter("C1"),
            meter("D1", "mute"),
        ],
        readings=[
            *history("A1", [2, 6, None]),
            *history("D1", [None]),
            *((meter_id, day(0), 6, ZONE) for meter_id in ("A2", "B1", "C1")),
        ],
    ) == [
        ("A", "particulier", 2, 10, 1, 5, 0.5),
        ("B", "particulier", 1, 6, 3, None, 1.5),
        ("C", "particulier", 1, 6, None, None, None),
    ]


def test_customer_without_meters_is_neither_retained_nor_churned(run):
    assert run(
        reports.customer_cohort_retention,
        customers=[
            make_customer_row("stays", day(0)),
            make_customer_row("left", day(364)),
            make_customer_row("never", day(1)),
            make_customer_row("undated"),
        ],
        meters=[
            meter("M", "stays"),
            with_terminated_status(meter("N", "stays")),
            with_terminated_status(meter("O", "left")),
        ],
        readings=history("M", [1, None]) + history("O", [2]),
    ) == [
        (2025, "particulier", 3, 1, 1, 0.5, 3),
        (None, "particulier", 1, 0, 0, None, 0),
    ]


def test_daily_peak_uses_earliest_tied_hour_and_zero_peak_has_null_load_factor(run):
    assert run(
        reports.zone_daily_peaks,
        meters=[meter("M"), meter("N"), meter("S", zone=SOUTH_ZONE)],
        hourly_readings=[
            ("M", timestamp_at(7), 2),
            ("N", timestamp_at(7), 2),
            ("M", timestamp_at(8), 1),
            *[("M", timestamp_at(19), 4)] * 2,
            ("S", timestamp_at(3), 0),
        ],
    ) == [(SOUTH_ZONE, day(0), 1, 3, 0, 1, None), (ZONE, day(0), 3, 7, 4, 2, 0.75)]


def test_hourly_totals_reconcile_with_daily_readings_within_tolerance(run):
    daily_kwh = {"close": 24.02, "off": 23.97, "partial": 23, "unread": None}
    assert run(
        reports.hourly_daily_reconciliation,
        meters=map(meter, daily_kwh),
        readings=[(meter_id, day(0), kwh, ZONE) for meter_id, kwh in daily_kwh.items()],
        hourly_readings=[
            (meter_id, timestamp_at(hour), 1)
            for meter_id in daily_kwh
            for hour in range(24 if meter_id < "p" else 23)
        ],
    ) == [
        ("close", day(0), 24, 24, Decimal("24.02"), "agrees"),
        ("off", day(0), 24, 24, Decimal("23.97"), "differs"),
        ("partial", day(0), 23, 23, 23, "incomplete"),
        ("unread", day(0), 23, 23, None, "no_daily"),
    ]


def test_thermal_regression_requires_eleven_days_and_varying_hdd(run):
    assert run(
        reports.meter_thermal_sensitivity,
        weather=make_weather_rows(ZONE, range(11))
        + make_weather_rows(SOUTH_ZONE, [4] * 11),
        readings=[
            *history("flat", [7] * 11),
            *history("heated", [3 + 2 * hdd for hdd in range(11)]),
            *history("mild", range(11), SOUTH_ZONE),
            *history("short", [*range(10), None]),
        ],
    ) == [
        ("flat", 11, 7, 0, None),
        ("heated", 11, approx(3), approx(2), approx(1)),
        ("mild", 11, None, None, None),
    ]


def test_zone_consumption_is_normalised_to_global_mean_hdd(run):
    assert run(
        reports.zone_climate_benchmark,
        customers=[customer("C")],
        meters=[meter("M"), meter("S", zone=SOUTH_ZONE)],
        weather=make_weather_rows(ZONE, [8, 12, None])
        + make_weather_rows(SOUTH_ZONE, [2, 2]),
        readings=history("M", [20, 28, 99]) + history("S", [5, 7], SOUTH_ZONE),
    ) == [
        (SOUTH_ZONE, 2, 6, 2, None, None),
        (ZONE, 2, 24, 10, approx(2), approx(24 + 2 * (6 - 10))),
    ]


def test_join_audit_assigns_first_applicable_reason_to_unmatched_readings(run):
    actual = run(
        reports.analytic_join_audit,
        customers=[customer("C")],
        meters=[meter("M"), meter("moved"), meter("blank"), meter("stray", "unknown")],
        weather=make_weather_rows(ZONE, [1, 1]),
        readings=[
            *history("M", [1, None]),
            *history("moved", [2], SOUTH_ZONE),
            *(
                (meter_id, day(0), kwh, None)
                for meter_id, kwh in (("blank", 3), ("stray", 4), ("unknown", None))
            ),
        ],
    )
    assert [row[1:] for row in actual] == [
        ("joined", 2, 1, 0, 1),
        ("no_customer", 1, 0, 0, 4),
        ("no_meter", 1, 1, 0, 0),
        ("no_weather", 1, 0, 1, 2),
        ("no_zone", 1, 0, 0, 3),
    ]


def test_value_can_violate_multiple_rules_but_null_violates_only_one(run):
    assert run(
        quality.check_violations,
        raw_customers=with_line_numbers(
            [
                make_customer_row("é" * 10, None, 5),
                make_customer_row("é" * 11, None, 6),
                make_customer_row(None),
            ]
        ),
        raw_weather=with_line_numbers(
            [(day(0), ZONE, 5, 5, 5), (day(0), "z" * 51, 5, 5.01, 5)]
        ),
        raw_readings=with_line_numbers(
            [("M", day(0), kwh, None) for kwh in ("-0.00", "-0.01", "ERR")]
        ),
    ) == [
        ("raw_customers", 2, "customer_id", "too_long"),
        ("raw_customers", 2, "household_size", "out_of_range"),
        ("raw_customers", 3, "customer_id", "missing"),
        ("raw_readings", 2, "kwh", "out_of_range"),
        ("raw_weather", 2, "temp_min", "out_of_range"),
        ("raw_weather", 2, "zone_name", "not_listed"),
        ("raw_weather", 2, "zone_name", "too_long"),
    ]


def test_key_violations_distinguish_exact_duplicates_from_conflicting_versions(run):
    assert run(
        quality.key_violations,
        raw_customers=with_line_numbers(map(customer, ["C", "c", "C", None])),
        raw_readings=with_line_numbers(
            [
                *(("M", day(0), kwh, ZONE) for kwh in ("1", "1.0", "1")),
                ("M", None, "1", ZONE),
            ]
        ),
    ) == [
        ("raw_customers", "C", None, "repeated", 2, 1, 1),
        ("raw_customers", None, None, "null_key", 1, 1, 4),
        ("raw_readings", "M", day(0), "repeated", 3, 2, 1),
        ("raw_readings", "M", None, "null_key", 1, 1, 4),
    ]


def test_orphan_check_accepts_parent_keys_from_stored_or_raw_rows(run):
    assert run(
        quality.orphan_rows,
        meters=[meter("stored")],
        raw_meters=with_line_numbers([meter("delivered", "nobody", "Atlantis")] * 2),
        raw_readings=with_line_numbers(
            (meter_id, day(0), "1", ZONE)
            for meter_id in ("stored", "delivered", "Stored", None)
        ),
        fraud_cases=[("stored ", None, None, None)] * 3,
    ) == [
        ("fraud_cases", "stored ", 3),
        ("raw_meters", "nobody", 2),
        ("raw_readings", "Stored", 1),
    ]


def test_serving_checks_flag_values_allowed_by_store(run):
    assert run(
        quality.serving_violations,
        customers=[
            make_customer_row("complete", day(0), None, 50),
            make_customer_row("crowded", None, 6, 50),
        ],
        meters=[
            (
                "M",
                "C",
                ZONE,
                "residentiel",
                7,
                "unlisted",
                "unlisted",
                day(0),
                "unlisted",
            )
        ],
        weather=make_weather_rows(ZONE, [None]),
        readings=history("M", [0, -0.01, None]),
    ) == [
        ("customers", "crowded", None, "household_size", "invalid"),
        ("customers", "crowded", None, "joined_on", "missing"),
        ("meters", "M", None, "kva", "invalid"),
        ("readings", "M", day(1), "kwh", "invalid"),
        ("readings", "M", day(2), "kwh", "missing"),
        ("weather", ZONE, day(0), "hdd", "missing"),
    ]
