import threading
from pathlib import Path
from unittest import mock

import pytest

from meterworks import runtime
from meterworks.sources.files import FileSystem
from tests.helpers import LARGE_DATA_CONF, get_physical_plan, settings


def make_session_without_shared_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_dir_is_created_under_configured_checkpoint_dir(spark):
    assert Path(runtime.create_scratch_dir(spark, "test")).parent == Path(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    )


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(make_session_without_shared_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = make_session_without_shared_dir("local[2]")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        runtime.get_shared_dir(session)
    )


@pytest.mark.parametrize(
    ("is_local", "heap_mb", "n_collections"),
    [(False, 600, 1), (False, 300, 0), (True, 600, 0)],
)
def test_materialise_triggers_gc_only_for_large_heap_on_cluster(
    is_local, heap_mb, n_collections
):
    df = mock.Mock(
        sparkSession=make_session_without_shared_dir("local[2]" if is_local else "yarn")
    )
    jvm_runtime = df.sparkSession._jvm.java.lang.Runtime.getRuntime()
    jvm_runtime.totalMemory.return_value, jvm_runtime.maxMemory.return_value = (
        heap_mb << 20,
        750 << 20,
    )
    runtime.materialise_to_parquet(df, "unused")
    assert jvm_runtime.gc.call_count == n_collections


def test_finished_jobs_are_released_during_concurrent_calls(spark):
    releases = threading.Semaphore(0)

    def wait_for_three_releases():
        return all(releases.acquire(timeout=5) for _ in range(3))

    with mock.patch.object(
        runtime, "release_finished_jobs", lambda _: releases.release()
    ):
        assert runtime.run_concurrently(
            spark, lambda: runtime.run_concurrently(spark, wait_for_three_releases)
        ) == [[True]]


def test_only_application_created_dirs_can_be_removed(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_temporary_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove_temporary_folder(str(tmp_path))
    with runtime.short_lived_folder(spark, "test") as scratch_dir:
        assert runtime.materialise_to_parquet(spark.range(3), scratch_dir).count() == 3
    assert tmp_path.exists()
    assert not Path(scratch_dir).exists()


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_respects_row_limit(spark, n_rows, is_broadcast):
    with settings(spark, LARGE_DATA_CONF), mock.patch.object(
        runtime, "MAX_BROADCAST_ROWS", 10
    ):
        joined_df = spark.range(100).join(
            runtime.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == n_rows


@pytest.mark.parametrize(("length", "is_broadcast"), [(984, True), (985, False)])
def test_broadcast_respects_byte_limit(spark, length, is_broadcast):
    lookup_df = runtime.create_small_dataframe(
        spark, [("x" * length,), (None,)], "name string"
    )
    with settings(spark, LARGE_DATA_CONF), mock.patch.object(
        runtime, "MAX_BROADCAST_BYTES", 1000
    ):
        joined_df = (
            spark.range(9)
            .selectExpr("string(id) AS name")
            .join(runtime.broadcast_if_small(lookup_df), "name")
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
