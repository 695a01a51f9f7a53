"""Registry of streaming jobs and their source tables, keyed by result name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterworks.schemas import (
    COMPLAINTS,
    HOURLY_READINGS,
    METERS,
    READINGS,
    WEATHER,
    Table,
)
from meterworks.sources.store import Store
from meterworks.streaming import aggregates, hourly_load, profiles, sessions
from meterworks.streaming.arrivals import read_file_stream
from meterworks.streaming.sinks import StreamingResultTable


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job with its result schema, source table and lookup tables from the store.

    ``state_columns`` are carried between batches and excluded from the returned result. If ``key`` is set, an
    input row can only affect result rows with the same value in that column.
    """

    job: Callable[..., StreamingQuery]
    ddl: str
    follows: Table
    looks_up: tuple[Table, ...] = ()
    state_columns: tuple[str, ...] = ()
    key: str | None = None

    def run(
        self,
        arrivals: str,
        store: Store,
        output_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process the available files in ``arrivals`` and return the updated result from ``output_dir``.

        If ``every`` is set, keep running at that trigger interval instead.
        """
        result = StreamingResultTable(store.spark, output_dir, self.ddl, self.key)
        stream_df = read_file_stream(
            store.spark, arrivals, self.follows, files_per_batch
        )
        self.job(
            stream_df, *map(store.read, self.looks_up), result, every
        ).awaitTermination()
        return result.read().drop(*self.state_columns)


STREAMING_JOBS = {
    "zone_daily_demand": StreamingJob(
        aggregates.zone_daily_demand,
        aggregates.ZONE_DAILY_DEMAND_SCHEMA,
        READINGS,
        (WEATHER,),
    ),
    "complaint_kpis": StreamingJob(
        aggregates.complaint_kpis, aggregates.COMPLAINT_KPIS_SCHEMA, COMPLAINTS
    ),
    "zone_hourly_load": StreamingJob(
        hourly_load.zone_hourly_load,
        hourly_load.ZONE_HOURLY_LOAD_SCHEMA,
        HOURLY_READINGS,
        (METERS,),
    ),
    "meter_sessions": StreamingJob(
        sessions.meter_sessions,
        sessions.METER_SESSIONS_SCHEMA,
        HOURLY_READINGS,
        key="meter_id",
    ),
    "meter_profiles": StreamingJob(
        profiles.meter_profiles,
        profiles.METER_PROFILES_SCHEMA,
        READINGS,
        state_columns=profiles.STATE_COLUMNS,
        key="meter_id",
    ),
}
