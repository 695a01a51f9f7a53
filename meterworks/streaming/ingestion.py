"""Streaming ingestion of readings into the store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.energy import KWH_DECIMAL_TYPE, valid_kwh_text
from meterworks.ingest import audit_trail
from meterworks.ingest.imputation import DAY_FIRST_KEY
from meterworks.ingest.load import stored_keys_near, unknown_parents
from meterworks.operators.daily_keys import DailyKeyProfile
from meterworks.operators.dedup import keep_first
from meterworks.operators.joins import flag_members
from meterworks.operators.rules import breaks_any, reasons
from meterworks.quality.constraints import load_rules
from meterworks.runtime import short_lived_folder, materialise_to_parquet
from meterworks.schemas import METERS, READINGS
from meterworks.sources.store import Store
from meterworks.streaming.sinks import start

# Name prefix for the files that the stream appends to the store.
STREAM_LABEL = "stream"


def ingest_readings(
    raw_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Run ``load_batch`` on each micro-batch of raw readings, which must arrive in ``line_no`` order."""
    store.recover()
    return start(
        raw_df,
        lambda batch_df, _: load_batch(store, batch_df),
        f"{store.history}/stream_checkpoint",
        trigger_interval,
    )


def load_batch(store: Store, raw_df: DataFrame) -> None:
    """Quarantine invalid rows and append the first valid row per meter and day, unless its key already exists.

    Invalid kWh values are stored as null because imputation would depend on batch boundaries. Rows are
    deduplicated against the stored keys, so late data is always accepted and replaying a batch is idempotent.
    """
    parsed_df = raw_df.withColumn("kwh", valid_kwh_text("kwh").cast(KWH_DECIMAL_TYPE))
    rules = load_rules(READINGS)
    unknown_meters_df = unknown_parents(raw_df, READINGS, store.read_or_empty(METERS))
    with short_lived_folder(store.spark, "batch") as scratch_dir:
        flagged_df = materialise_to_parquet(
            flag_members(parsed_df, unknown_meters_df, "is_orphan"),
            scratch_dir,
            compact=True,
        )

        rejected_df = flagged_df.filter(breaks_any(rules)).select(
            *raw_df.columns, reasons(rules).alias("reasons")
        )
        fingerprint = rejected_df.agg(
            audit_trail.fingerprint(rejected_df.columns)
        ).first()[0]
        audit_trail.record(
            store, audit_trail.QUARANTINE, READINGS, rejected_df, fingerprint
        )

        valid_df = flagged_df.filter(~breaks_any(rules)).select(*raw_df.columns)
        key_profile = DailyKeyProfile(
            valid_df,
            READINGS.key,
            stored_keys_near(store, READINGS, flagged_df),
            scratch_dir,
        )
        deduplicated_df = key_profile.firsts(
            lambda candidates_df: keep_first(candidates_df, DAY_FIRST_KEY)
        )
        store.append(
            READINGS,
            deduplicated_df.filter("NOT is_stored"),
            STREAM_LABEL,
            bounded_by=valid_df,
        )
