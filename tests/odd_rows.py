"""Generate small tables dense in edge cases. All rows, including the malformed ones, are synthetic test data.

Only the store's key and not-null constraints are respected. Values are sampled from short lists so that ties,
duplicates, nulls, boundary values and orphaned rows all occur.
"""

import random
from datetime import date, datetime, timedelta

from meterworks import schemas
from meterworks.schemas import Table

FIRST_DAY = date(2024, 12, 20)
N_DAYS = 220
ZONES = ["Val-Nord", "Centre-Ville", "Rives-Sud", "val-nord"]
CUSTOMER_IDS = [f"C{n}" for n in range(8)] + ["C-much-too-long"]
METER_IDS = [f"M{n}" for n in range(14)] + ["m0", "Mé", "M-far-far-too-long"]
NEW_METER_IDS = [f"N{n}" for n in range(12)]

VALID_KWH = [
    "12.50",
    "1.01",
    "1.02",
    " 7 ",
    "+3.005",
    "0.226e1",
    "5.",
    ".5",
    "-0.00",
    "0",
    "999999.994",
    "999999.995",
]
INVALID_KWH = [
    None,
    "",
    "-1",
    "NaN",
    "inf",
    "1,5",
    "3 kWh",
    "1d",
    "1e12",
    "\t4",
    "4\n",
    "٤",
    'frame "a,b"\\',
    "#",
]
MESSAGES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    '\\"',
    "é🙂",
    "x" * 9000,
]

# Around the skipped and repeated hours of the Central European DST transitions, and an ordinary midnight.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 30),
    datetime(2025, 10, 26),
    datetime(2025, 1, 31, 22),
]
MINUTE_OFFSETS = [0, 0, 3, 59, 60, 120, 150, 240, 331, 600]


def generate_edge_case_rows(seed: int) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    return (
        _generate_store_rows(rng)
        | _generate_delivery_rows(rng)
        | _generate_side_table_rows(rng)
    )


def _day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def _sample_with_edge_cases(rng: random.Random, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.93 else rng.choice(edge_cases)


def _generate_customer(
    rng: random.Random, customer_id: str | None, *null_values: None
) -> tuple:
    return (
        customer_id,
        _sample_with_edge_cases(
            rng,
            rng.choice(["particulier", "entreprise"]),
            "Entreprise",
            "s" * 21,
            *null_values,
        ),
        _sample_with_edge_cases(
            rng, rng.choice(["L'Isle", "", "🙂" * 50]), "t" * 51, *null_values
        ),
        _sample_with_edge_cases(rng, "01000", "0" * 11, *null_values),
        rng.choice([None, date(2020, 1, 1), date(2021, 12, 31)]),
        _sample_with_edge_cases(rng, rng.choice([None, 1, 5]), 0, 6),
        rng.choice([None, 0, -5, 40, 40, 90]),
    )


def _generate_meter(
    rng: random.Random, meter_id: str | None, customer_ids: list, *null_values: None
) -> tuple:
    return (
        meter_id,
        _sample_with_edge_cases(rng, rng.choice(customer_ids), "nobody", *null_values),
        _sample_with_edge_cases(
            rng, rng.choice(ZONES[:3]), "Rives-Sud ", "z" * 31, *null_values
        ),
        _sample_with_edge_cases(
            rng,
            rng.choice(["residentiel", "residentiel", "industriel"]),
            "Industriel",
            *null_values,
        ),
        _sample_with_edge_cases(rng, rng.choice([6, 250]), 0, 7, *null_values),
        _sample_with_edge_cases(
            rng, rng.choice([None, "electrique", "gaz"]), "électrique"
        ),
        _sample_with_edge_cases(
            rng,
            rng.choice(["communicant", "communicant", "ancien"]),
            "ANCIEN",
            *null_values,
        ),
        rng.choice([None, _day(-400), _day(0), _day(100), _day(900)]),
        _sample_with_edge_cases(
            rng, rng.choice(["actif", "actif", "resilie"]), "actif ", *null_values
        ),
    )


def _generate_store_rows(rng: random.Random) -> dict[Table, list[tuple]]:
    def sample_kwh(meter_index: int, offset: int) -> float | None:
        fixed_kwh_by_meter = {0: None, 1: 0, 2: 0.1, 3: 0 if offset < 100 else 4}
        if meter_index in fixed_kwh_by_meter:
            return fixed_kwh_by_meter[meter_index]
        max_kwh = 3 if meter_index in (4, 5) and offset > 100 else 20
        return _sample_with_edge_cases(
            rng,
            round(rng.uniform(1, max_kwh), 2),
            None,
            0,
            -2.5,
            999999.99 if meter_index == 6 else 9,
        )

    history_lengths = [N_DAYS] * 10 + [0, 1, 10, 11, 90, 91, 179]
    readings = [
        (
            meter_id,
            _day(offset),
            sample_kwh(meter_index, offset),
            _sample_with_edge_cases(rng, ZONES[meter_index % 4], None, "Val-Nord"),
        )
        for meter_index, (meter_id, history_length) in enumerate(
            zip(METER_IDS, history_lengths, strict=True)
        )
        for offset in range(history_length)
        if offset != 50 and (history_length < N_DAYS or rng.random() < 0.95)
    ] + [("unlisted", _day(3), 5, "Val-Nord"), ("M4", date(2025, 12, 25), 5, None)]
    rng.shuffle(readings)

    def sample_temperature() -> float | None:
        return _sample_with_edge_cases(rng, round(rng.uniform(-5, 20), 1), None)

    return {
        schemas.CUSTOMERS: [
            _generate_customer(rng, customer_id) for customer_id in CUSTOMER_IDS
        ],
        schemas.METERS: [
            _generate_meter(rng, meter_id, CUSTOMER_IDS[1:]) for meter_id in METER_IDS
        ],
        schemas.WEATHER: [
            (
                _day(offset),
                zone,
                None if offset == 30 else sample_temperature(),
                sample_temperature(),
                9,
                0.1 if zone_index == 2 else sample_temperature(),
            )
            for offset in range(N_DAYS)
            for zone_index, zone in enumerate(ZONES)
            if offset != 2 and rng.random() < 0.97
        ],
        schemas.READINGS: readings,
    }


def _generate_delivery_rows(rng: random.Random) -> dict[Table, list[tuple]]:
    new_customer_ids = [f"D{n}" for n in range(12)]
    days = [
        None,
        *(
            _day(offset)
            for offset in (-400, -16, -15, 0, 1, 2, 15, 16, 50, 221, 222, 223)
        ),
    ]

    def generate_reading() -> tuple:
        meter_id = rng.choice(
            [None, "stranger", "mute", *METER_IDS[:5], METER_IDS[-1], *NEW_METER_IDS]
        )
        is_always_invalid = meter_id in ("mute", "N0", "N1", "M0")
        kwh = rng.choice(
            INVALID_KWH if is_always_invalid or rng.random() < 0.35 else VALID_KWH
        )
        return (
            meter_id,
            rng.choice(days),
            kwh,
            rng.choice([None, "", "z" * 51, *ZONES, *ZONES]),
        )

    def sample_temperature() -> float | None:
        return _sample_with_edge_cases(
            rng,
            rng.choice([None, 5.25, 5.35, -5.25, 5.34, 17, 21]),
            -999,
            -982.95,
            999.94,
            999.95,
        )

    rows_by_table = {
        schemas.RAW_CUSTOMERS: [
            _generate_customer(rng, customer_id, None)
            for customer_id in [
                *new_customer_ids,
                "D0",
                "C0",
                "C0",
                None,
                None,
                "D" * 11,
            ]
        ],
        schemas.RAW_METERS: [
            _generate_meter(rng, meter_id, new_customer_ids + CUSTOMER_IDS, None)
            for meter_id in [*NEW_METER_IDS, "N2", "M0", "M0", None, "N" * 13]
        ],
        schemas.RAW_WEATHER: [
            (
                rng.choice(days),
                rng.choice([None, *ZONES]),
                sample_temperature(),
                sample_temperature(),
                sample_temperature(),
            )
            for _ in range(120)
        ],
        schemas.RAW_READINGS: [generate_reading() for _ in range(500)]
        + [("N3", _day(0), "1", "Val-Nord")] * 250,
    }
    return {
        table: [
            (line_no, *row)
            for line_no, row in zip(
                rng.sample(range(5000), len(rows)), rows, strict=True
            )
        ]
        for table, rows in rows_by_table.items()
    }


def _generate_side_table_rows(rng: random.Random) -> dict[Table, list[tuple]]:
    def sample_timestamp() -> datetime | None:
        return _sample_with_edge_cases(
            rng,
            rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=rng.choice(MINUTE_OFFSETS)),
            None,
            BASE_TIMESTAMPS[0] + dst_gap_offset,
        )

    def sample_nullable(*values):
        return rng.choice([None, *values])

    dst_gap_offset = timedelta(hours=2, minutes=30, microseconds=999999)
    full_day_readings = [
        (meter_id, datetime(2025, 1, 5, hour), kwh if hour == 0 else 0)
        for meter_id, kwh in [("M0", 1), ("M1", 0.02), ("M2", 0.121)]
        for hour in range(24)
    ]
    rows_by_table = {
        schemas.HOURLY_READINGS: full_day_readings
        + [
            (
                sample_nullable("stranger", *METER_IDS[:12]),
                sample_timestamp(),
                sample_nullable(-1, 0, 0.5, 1.125, 1.125, 40.007),
            )
            for _ in range(400)
        ],
        schemas.INCIDENTS: [
            (
                sample_nullable("I1", "I2", "#3", ""),
                sample_timestamp(),
                sample_nullable(-5, 0, 1, 30, 60, 61, 2**31 - 1),
                sample_nullable(*ZONES),
                *details,
            )
            for details in [
                (
                    sample_nullable("coupure", "Coupure"),
                    sample_nullable(1, 2**31 - 1),
                    sample_nullable("storm"),
                )
                for _ in range(150)
            ]
        ],
        schemas.COMPLAINTS: [
            (
                sample_nullable(1, 2),
                sample_nullable("nobody", *CUSTOMER_IDS),
                sample_nullable(_day(0), _day(12)),
                *details,
            )
            for details in [
                (
                    sample_nullable("web", "Web", "web ", ""),
                    sample_nullable(0, 2, 3, 5),
                    sample_nullable(*MESSAGES),
                )
                for _ in range(80)
            ]
        ],
        schemas.FRAUD_CASES: [
            (
                meter_id,
                sample_nullable(_day(10), _day(400)),
                sample_nullable("sous_comptage", "autre"),
                sample_nullable("confirmee"),
            )
            for meter_id in [
                "M4",
                "M4",
                "M3",
                "M12",
                "M7",
                "M9",
                "M0",
                "m4",
                "N1",
                None,
            ]
        ],
    }
    return {
        table: [*rows, *rows[::3], (None,) * len(table.fields)]
        for table, rows in rows_by_table.items()
    }
