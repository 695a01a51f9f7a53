"""Test that profiles built from monthly aggregates match those from individual readings. All data is synthetic."""

import random
import statistics
from decimal import Decimal
from unittest import mock

import pytest

from meterworks.fraud.features import meter_profiles
from meterworks.operators import key_filter
from meterworks.schemas import READINGS
from tests.helpers import ZONE, day, frame, measure_max_shuffle_rows


def compute_reference_profile(values, n_end):
    non_null, early, late = (
        [v for v in subset if v is not None]
        for subset in (values, values[:n_end], values[-n_end:])
    )
    return (
        float(statistics.mean(non_null)) if non_null else None,
        float(statistics.stdev(non_null)) if len(non_null) > 1 else None,
        non_null.count(0),
        len(non_null),
        (
            float(statistics.mean(late) / statistics.mean(early))
            if late and sum(early)
            else None
        ),
    )


@pytest.mark.parametrize(("n_end", "keys_per_slot"), [(90, 1), (31, 1), (5, 10**6)])
def test_profiles_match_reference_for_any_window_boundary(spark, n_end, keys_per_slot):
    rng = random.Random(0)

    def generate_history(days):
        values = (
            rng.choice(
                [None, Decimal(0), *[Decimal(rng.randrange(-50, 9999)) / 100] * 5]
            )
            for _ in days
        )
        return [
            row
            for row in zip(map(day, days), values, strict=True)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]

    histories = {
        f"M{n}": generate_history(sorted(rng.sample(range(-n, 2 * n), n)))
        for n in range(1, 240, 3)
    }
    histories |= {
        None: generate_history(range(200)),
        "undated": [(None, Decimal(7)), *generate_history(range(200))],
        "mute": [(day(n), None) for n in range(100)],
        "whole months": [(day(n), Decimal(n)) for n in range(212)],
        "steady": [(day(n), Decimal("0.10")) for n in range(200)],
        "flood": [(day(0), Decimal("999999.99"))] * 2000
        + [(day(1), Decimal("999999.98"))],
    }
    rows = [
        (meter_id, *row, ZONE)
        for meter_id, history in histories.items()
        for row in history
    ]
    with mock.patch.object(key_filter, "KEYS_PER_SLOT", keys_per_slot):
        actual = meter_profiles(
            frame(spark, READINGS, rng.sample(rows, len(rows))), n_end
        ).collect()
    assert len(actual) == len(histories)
    for meter_id, *profile in actual:
        expected = compute_reference_profile(
            [kwh for _, kwh in histories[meter_id]], n_end
        )
        assert profile == [
            v if v is None else pytest.approx(v, rel=1e-14, abs=0) for v in expected
        ], meter_id


def test_profiles_limit_shuffle_volume(spark):
    rows = [
        (f"M{meter_no}", day(n), 1, ZONE)
        for meter_no in range(10)
        for n in range(3, 730)
    ]
    assert (
        measure_max_shuffle_rows(meter_profiles(frame(spark, READINGS, rows)))
        < len(rows) / 8
    )
