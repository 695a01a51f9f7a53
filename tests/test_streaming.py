"""Test that streaming results match the batch result regardless of micro-batch boundaries and restarts."""

import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from meterworks.plain_sql import statement
from meterworks.schemas import (
    CUSTOMERS,
    HOURLY_READINGS,
    METERS,
    RAW_READINGS,
    READINGS,
)
from meterworks.sources.files import FileSystem
from meterworks.sources.store import Store
from meterworks.streaming import sinks
from meterworks.streaming.live_results import STREAMING_JOBS
from tests.helpers import (
    to_arrow_table,
    assert_same_rows,
    day,
    connect_duckdb,
    stop_at_call,
    collect_sorted_tuples,
)


def write_stream_file(source_dir, file_no, arrow_table):
    """Write a stream input file, offsetting its mtime so it is processed after lower-numbered files."""
    source_dir.mkdir(exist_ok=True)
    file = source_dir / f"{file_no}.parquet"
    pq.write_table(arrow_table, file)
    os.utime(file, (file.stat().st_atime, file.stat().st_mtime + file_no))


def remove_batch_commit(checkpoint_dir, batch_id):
    """Delete the commit log entry to simulate a crash between writing the latest batch and committing it."""
    for commit_file in (checkpoint_dir / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_handles_out_of_order_data_restarts_and_replayed_batches(
    spark, odd_dir, tmp_path, name
):
    job = STREAMING_JOBS[name]
    store = Store(spark, odd_dir)
    rows = pq.read_table(store.path(job.follows))
    source_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "result"
    batches = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
    ]

    def run_job():
        return job.run(str(source_dir), store, str(output_dir), files_per_batch=1)

    write_stream_file(source_dir, 0, rows.slice(0, 0))
    write_stream_file(source_dir, 1, batches[0])
    write_stream_file(source_dir, 2, batches[1])
    with stop_at_call(FileSystem, "commit_text", 3):
        run_job()
    run_job()
    remove_batch_commit(output_dir / "checkpoint", 2)
    write_stream_file(source_dir, 3, batches[2])
    os.utime(source_dir / "3.parquet", (0, 0))

    expected = connect_duckdb(odd_dir).sql(statement(name)).to_arrow_table()
    assert_same_rows(run_job().select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "counted"), [("meter_profiles", "n_days"), ("meter_sessions", "n_rows")]
)
def test_batch_writes_only_updated_meters_until_deltas_are_compacted(
    store, tmp_path, monkeypatch, name, counted
):
    monkeypatch.setattr(sinks, "MAX_DELTAS", 3)
    job = STREAMING_JOBS[name]
    output_dir = tmp_path / "result"
    all_meter_ids = [f"M{n}" for n in range(9)]

    def write_batch(batch_id, meter_ids):
        row = (
            (datetime(2025, 1, 1, 8, batch_id), 1)
            if job.follows == HOURLY_READINGS
            else (day(batch_id), 1, None)
        )
        write_stream_file(
            tmp_path / "arrivals",
            batch_id,
            to_arrow_table(job.follows, [(meter_id, *row) for meter_id in meter_ids]),
        )

    def run_job():
        """Run the job and return the per-meter counts and the number of rows written by this run."""
        existing_files = set(output_dir.glob("result-*/*.parquet"))
        result_df = job.run(
            str(tmp_path / "arrivals"), store, str(output_dir), files_per_batch=1
        )
        n_written = sum(
            pq.read_metadata(file).num_rows
            for file in set(output_dir.glob("result-*/*.parquet")) - existing_files
        )
        return [
            n for _, n in collect_sorted_tuples(result_df, "meter_id", counted)
        ], n_written

    for batch_id, meter_ids in enumerate([all_meter_ids, ["M0"], ["M1"]]):
        write_batch(batch_id, meter_ids)
    assert run_job() == ([2, 2] + [1] * 7, 9 + 1 + 1)
    remove_batch_commit(output_dir / "checkpoint", 2)
    write_batch(3, ["M0"])
    assert run_job() == ([3, 2] + [1] * 7, 1 + 1)
    write_batch(4, ["M0"])
    write_batch(5, ["M8"])
    assert run_job() == ([4, 2] + [1] * 6 + [2], 9 + 1)
