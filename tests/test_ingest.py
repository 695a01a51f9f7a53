from pathlib import Path

import pytest
from meterworks.ingest.corrections import upsert_corrections
from meterworks.ingest.deletion import cascade_delete
from meterworks.runtime import create_small_dataframe
from meterworks.schemas import (
    CUSTOMERS,
    RAW_TABLE_BY_STORE_TABLE,
    METERS,
    RAW_READINGS,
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
    with_line_numbers,
    stop_at_call,
    collect_sorted_tuples,
)

DELIVERY = {
    CUSTOMERS: [customer("C"), customer("twice"), customer("twice")],
    METERS: [meter("M"), meter("orphan", "twice", "Atlantis")],
    WEATHER: [(day(0), ZONE, 5, 1, 9), (day(1), ZONE, 9999, 3, 2)],
    READINGS: [
        ("M", day(0), "4", ZONE),
        ("M", day(0), "5", ZONE),
        ("M", day(40), "ERR", None),
        ("orphan", day(0), "1e6", ZONE),
    ],
}


@pytest.fixture
def delivery(spark):
    return {
        table: frame(spark, RAW_TABLE_BY_STORE_TABLE[table], with_line_numbers(rows))
        for table, rows in DELIVERY.items()
    }


def populate_store(store, rows_by_table):
    for table, rows in rows_by_table.items():
        store.append(table, frame(store.spark, table, rows))


@pytest.mark.parametrize("rewrite_no", [2, 3])
def test_interrupted_cascade_delete_leaves_no_orphans_and_can_be_retried(
    spark, store, rewrite_no
):
    meters = [meter("of_leaver", "leaver"), meter("retired"), meter("kept")]
    readings = [(row[0], day(31 * n), 1, ZONE) for n, row in enumerate(meters)]
    populate_store(
        store,
        {
            CUSTOMERS: [customer("C"), customer("leaver")],
            METERS: meters,
            READINGS: readings,
        },
    )
    ids_to_delete = (
        create_small_dataframe(
            spark, [("leaver",), ("leaver",), (None,)], "customer_id string"
        ),
        create_small_dataframe(spark, [("retired",), ("unknown",)], "meter_id string"),
    )

    with stop_at_call(Store, "rewrite", rewrite_no):
        cascade_delete(store, *ids_to_delete)
    for child_table in (METERS, READINGS):
        assert (
            store.read(child_table)
            .join(
                store.read(child_table.parent),
                list(child_table.parent.key),
                "left_anti",
            )
            .isEmpty()
        )

    cascade_delete(store, *ids_to_delete)
    remaining_rows = [
        collect_sorted_tuples(store.read(table))
        for table in (CUSTOMERS, METERS, READINGS)
    ]
    assert remaining_rows == [[customer("C")], meters[2:], readings[2:]]
