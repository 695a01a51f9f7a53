"""Shared storage for intermediate results, size-checked broadcasts and concurrent Spark jobs."""

import atexit
import gc
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from meterworks.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_CONCURRENT_JOBS = 8

# Driver heap polling interval during concurrent jobs, and the maximum fraction of time spent on cleanup.
CLEANUP_INTERVAL_SECONDS = 1.0
_CLEANUP_TIME_FRACTION = 0.1
_cleanup_lock = threading.Lock()

# The Parquet v2 writer delta-encodes line numbers and IDs.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    directory, which is deleted on application exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="meterworks-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_unique_name() -> str:
    """Generate a unique file or directory name prefixed with a UTC timestamp."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}Z_{uuid.uuid4().hex[:12]}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory on shared storage that is deleted on application exit."""
    scratch_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{generate_unique_name()}"
    )
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory and delete it on context exit. Intended for long-running applications."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        FileSystem(spark, scratch_dir).remove_temporary_folder(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that downstream steps survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(
    rows: DataFrame, scratch: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch directory and read them back.

    Prefer this to ``checkpoint`` for large tables: Parquet is smaller and supports column pruning.
    ``compact`` trades write time for smaller files, which is worthwhile for very large, narrow tables.
    """
    spark = rows.sparkSession
    path = (
        f"{scratch or create_scratch_dir(spark, 'table')}/rows-{generate_unique_name()}"
    )
    rows.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    release_finished_jobs(spark)
    return spark.read.schema(rows.schema).parquet(path)


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger GC to free finished jobs' plans and broadcasts once the driver heap exceeds half its maximum size.

    Spark cleans them up only after garbage collection, and over a long sequence of jobs the JVM tends to grow the
    heap instead of collecting. This is a no-op in local mode, where tasks need that heap.
    """
    jvm_runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if not is_local(spark) and 2 * jvm_runtime.totalMemory() > jvm_runtime.maxMemory():
        gc.collect()
        jvm_runtime.gc()


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the row and byte limits; otherwise the join shuffles as usual.

    Spark learns the size of a computed join side only after it has started shuffling the other one, so ``rows`` is
    checkpointed and measured up front. To skip this, pass a materialised table with at least as many rows as
    ``bounded_by``. That checks only the row count, so values must have a bounded length, as stored values do.
    """
    if bounded_by is not None:
        return broadcast(rows) if bounded_by.count() <= MAX_BROADCAST_ROWS else rows
    rows = checkpoint(rows)
    var_length_cols = [
        f.name
        for f in rows.schema
        if not isinstance(f.dataType, NumericType | BooleanType | DateType)
    ]
    lengths = (
        zeroifnull(octet_length(rows[name].cast("string"))) for name in var_length_cols
    )
    n_rows, n_bytes = rows.agg(
        count("*"), zeroifnull(F.sum(sum(lengths, lit(8 * len(rows.columns)))))
    ).first()
    return (
        broadcast(rows)
        if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
        else rows
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that scales with the readings table.

    Readings compress so well that Spark underestimates their size from the files.
    """
    return rows.hint("merge")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a callable to a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda call: pool.submit(inheritable_thread_target(spark)(call))


def run_concurrently(spark: SparkSession, *calls: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with background_jobs(spark) as submit:
        futures = [submit(call) for call in calls]
        _clean_up_while_waiting(spark, futures)
        return [future.result() for future in futures]


def _clean_up_while_waiting(spark: SparkSession, running: Sequence[Future]) -> None:
    """Wait for the futures to complete, periodically freeing driver memory held by finished jobs.

    A single call, such as a model fit, can launch hundreds of jobs. A lock lets only one waiter clean up at a time.
    """
    while wait(running, CLEANUP_INTERVAL_SECONDS).not_done:
        if _cleanup_lock.acquire(blocking=False):
            try:
                start_time = time.monotonic()
                release_finished_jobs(spark)
                wait(running, (time.monotonic() - start_time) / _CLEANUP_TIME_FRACTION)
            finally:
                _cleanup_lock.release()
