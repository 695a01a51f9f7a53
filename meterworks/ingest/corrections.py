"""Upserts of late-arriving and corrected readings that the daily load would skip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from meterworks.functions.energy import valid_kwh_text
from meterworks.ingest import audit_trail
from meterworks.operators.key_filter import KeyBloomFilter
from meterworks.runtime import disable_broadcast, materialise_to_parquet
from meterworks.schemas import KWH, METERS, READINGS
from meterworks.sources.parquet import month_partition_filter, get_distinct_months
from meterworks.sources.store import Store

_KEY = list(READINGS.key)


def upsert_corrections(store: Store, raw_readings: DataFrame) -> DataFrame:
    """Upsert the latest valid reading per meter and day, ignoring unknown meters. No values are imputed.

    Inserted rows take the meter's zone; updated rows keep their own. Old and new values are written to the audit
    trail first, and only affected month partitions are rewritten. Returns the changes as read back from the store.
    """
    store.recover()
    changes = materialise_to_parquet(
        _find_changed_readings(store, raw_readings), compact=True
    )
    months = get_distinct_months(changes, READINGS)
    if not months:
        return changes

    fingerprint = changes.agg(audit_trail.fingerprint(changes.columns)).first()[0]
    audit_trail.record(store, audit_trail.CORRECTIONS, READINGS, changes, fingerprint)
    key_filter = _build_key_filter(changes, _KEY)
    existing = store.read_or_empty(READINGS, month_partition_filter(months))
    false_positives = key_filter.candidates(existing).join(
        disable_broadcast(changes), _KEY, "left_anti"
    )
    unchanged = key_filter.others(existing).unionByName(false_positives)
    corrected = changes.select(*_KEY, col("new_kwh").alias("kwh"), "zone_name")
    store.rewrite(READINGS, unchanged.unionByName(corrected), months)

    stored = key_filter.candidates(
        store.read(READINGS, month_partition_filter(months))
    ).withColumnRenamed("kwh", "new_kwh")
    return changes.select(*_KEY, "change_type", "old_kwh").join(
        disable_broadcast(stored), _KEY
    )


def _build_key_filter(df: DataFrame, key_columns: list[str]) -> KeyBloomFilter:
    return KeyBloomFilter(df.select(*key_columns), df.count())


def _find_changed_readings(store: Store, raw_readings: DataFrame) -> DataFrame:
    meters = store.read(METERS).select("meter_id", col("zone_name").alias("meter_zone"))
    candidates = _build_key_filter(meters, ["meter_id"]).candidates(
        raw_readings.dropna(subset=_KEY)
    )
    # The aggregation already skips invalid values; filtering first would parse every value twice.
    parsed = candidates.withColumn("kwh", valid_kwh_text("kwh").try_cast(KWH))
    valid_line_no = when(col("kwh").isNotNull(), col("line_no"))
    latest = materialise_to_parquet(
        parsed.groupBy(*_KEY)
        .agg(max_by("kwh", valid_line_no).alias("new_kwh"))
        .filter(col("new_kwh").isNotNull())
        .join(meters, "meter_id"),
        compact=True,
    )
    stored = _build_key_filter(latest, _KEY).candidates(
        store.read_or_empty(
            READINGS, month_partition_filter(get_distinct_months(latest, READINGS))
        )
    )
    is_stored = col("is_stored")
    return (
        latest.join(
            disable_broadcast(stored.withColumn("is_stored", lit(True))), _KEY, "left"
        )
        .filter(~col("new_kwh").eqNullSafe(col("kwh")))
        .select(
            *_KEY,
            when(is_stored, "updated").otherwise("inserted").alias("change_type"),
            col("kwh").alias("old_kwh"),
            "new_kwh",
            when(is_stored, col("zone_name"))
            .otherwise(col("meter_zone"))
            .alias("zone_name"),
        )
    )
