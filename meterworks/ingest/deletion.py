"""Cascading deletes of customers, meters and their dependent rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from meterworks.domain import TERMINATED, LEGACY_METER
from meterworks.runtime import broadcast_if_small
from meterworks.schemas import CUSTOMERS, METERS, READINGS, Table
from meterworks.sources.parquet import month_partition_filter, get_distinct_months
from meterworks.sources.store import Store


def find_former_customers(meters: DataFrame) -> DataFrame:
    """Return the ids of customers who have at least one meter and only terminated contracts."""
    customers = meters.groupBy("customer_id").agg(
        bool_and(col("contract_status") == TERMINATED).alias("has_left")
    )
    return customers.filter("has_left").select("customer_id")


def find_retired_meters(meters: DataFrame) -> DataFrame:
    """Return the ids of legacy, manually read meters."""
    return meters.filter(col("meter_type") == LEGACY_METER).select("meter_id")


def cascade_delete(
    store: Store,
    customer_ids: DataFrame | None = None,
    meter_ids: DataFrame | None = None,
) -> None:
    """Delete the given customers and meters, cascading from customers to meters and from meters to readings.

    Unknown ids are ignored, and deleting a meter never deletes its customer. The ids are materialised before
    any write, so they may come from a query on the store. Child rows are deleted first, so an interrupted run
    leaves no orphans and can be completed by rerunning with the same ids.
    """
    store.recover()
    meters = store.read(METERS)
    customers_to_delete = broadcast_if_small(
        _find_existing_ids(store, CUSTOMERS, customer_ids)
    )
    customer_meters = meters.join(
        customers_to_delete, "customer_id", "left_semi"
    ).select("meter_id")
    meters_to_delete = broadcast_if_small(
        customer_meters.union(_find_existing_ids(store, METERS, meter_ids))
    )

    _delete(store, READINGS, meters_to_delete)
    _delete(store, METERS, meters_to_delete)
    _delete(store, CUSTOMERS, customers_to_delete)


def _find_existing_ids(store: Store, table: Table, ids: DataFrame | None) -> DataFrame:
    key = table.text_key
    if ids is None:
        return store.empty(table).select(key)
    return (
        store.read(table).select(key).join(ids.select(key).distinct(), key, "left_semi")
    )


def _delete(store: Store, table: Table, ids: DataFrame) -> None:
    """Delete rows matching ``ids`` by rewriting the affected month partitions, or the whole table if unpartitioned."""
    rows_to_delete = store.read(table).join(ids, ids.columns, "left_semi")
    if table.monthly_by:
        if months := get_distinct_months(rows_to_delete, table):
            store.rewrite(
                table,
                store.read(table, month_partition_filter(months)).join(
                    ids, ids.columns, "left_anti"
                ),
                months,
            )
    elif not rows_to_delete.isEmpty():
        store.rewrite(table, store.read(table).join(ids, ids.columns, "left_anti"))
