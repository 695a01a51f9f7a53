"""Run streaming queries in micro-batches and write their results to Parquet with exactly-once semantics."""

import json
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterworks.operators.joins import null_safe_join, union_all
from meterworks.runtime import broadcast_if_small, create_small_dataframe
from meterworks.sources.files import FileSystem

MAX_DELTAS = 24
_BATCH_MARKER = "_BATCH"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process the available data and stop, or keep running with the trigger interval ``every`` (e.g. ``5 minutes``).

    Restarting with the same checkpoint directory resumes the query and replays any interrupted batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


class _Layer(NamedTuple):
    slot: int
    n_rows: int


class StreamingResultTable:
    """A streaming query's result table with the schema ``ddl``, stored under ``root`` along with its checkpoint.

    Each snapshot is a list of layers: a full base layer followed by deltas, each of which replaces all rows for
    some values of ``key``. A batch writes one layer to a directory that the previous two batches do not reference,
    then writes a commit marker. Replaying an interrupted batch is therefore idempotent, and a snapshot that a
    reader has opened stays valid for two more batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, ddl: str, key: str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self._empty = create_small_dataframe(spark, [], ddl)
        self._files = FileSystem(spark, root)

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame before the first commit."""
        snapshots = self._stacks()
        return self._rows(snapshots[max(snapshots)])

    def mirror(
        self, aggregate_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Overwrite the table with a streaming aggregate on every batch. Spark manages the aggregation state."""
        return start(
            aggregate_df, self._write, f"{self.root}/checkpoint", every, "complete"
        )

    def fold(
        self,
        stream_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame, int], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Update the table to ``merge(current_df, batch_df, batch_no)`` on every batch. The table itself is the state.

        If the table has a key, only rows whose keys appear in the batch are merged and written as a delta. The table
        is compacted once the deltas hold as many rows as the base layer, or there are ``MAX_DELTAS`` of them.
        """

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            layers = self._stacks()[batch_no - 1]
            if (
                self.key
                and 0 < len(layers) <= MAX_DELTAS
                and sum(delta.n_rows for delta in layers[1:]) < layers[0].n_rows
            ):
                keys_df = broadcast_if_small(batch_df.select(self.key).distinct())
                self._write(
                    merge(self._rows(layers, keys_df), batch_df, batch_no),
                    batch_no,
                    *layers,
                )
            else:
                self._write(merge(self._rows(layers), batch_df, batch_no), batch_no)

        return start(stream_df, process_batch, f"{self.root}/checkpoint", every)

    def _stacks(self) -> dict[int, list[_Layer]]:
        """Map batch number to layers for each committed batch whose own directory has not been reused."""
        snapshots = {-1: []}
        for name in self._files.names_in(self.root):
            if self._files.exists(f"{self.root}/{name}/{_BATCH_MARKER}"):
                marker = json.loads(
                    self._files.read_text(f"{self.root}/{name}/{_BATCH_MARKER}")
                )
                snapshots[marker["batch_no"]] = [
                    _Layer(*layer) for layer in marker["layers"]
                ]
        return snapshots

    def _rows(
        self, layers: list[_Layer], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot by applying its deltas to the base layer, optionally filtered to the given keys."""
        layer_dfs = [self._scan(layer.slot) for layer in layers] or [self._empty]
        if keys_df is not None:
            layer_dfs = [
                null_safe_join(df, keys_df, [self.key], "left_semi") for df in layer_dfs
            ]
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = union_all(
            df.withColumn("_height", lit(version))
            for version, df in enumerate(delta_dfs)
        )
        is_latest = col("_height") == F.max("_height").over(
            Window.partitionBy(self.key)
        )
        latest_df = (
            changes_df.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .select(*base_df.columns)
        )
        return null_safe_join(
            base_df, changes_df.select(self.key), [self.key], "left_anti"
        ).union(latest_df)

    def _write(self, rows: DataFrame, batch_no: int, *prior_layers: _Layer) -> None:
        snapshots = self._stacks()
        used_slots = {
            layer.slot
            for prev_no in (batch_no - 2, batch_no - 1)
            for layer in snapshots.get(prev_no, ())
        }
        slot = next(slot for slot in count() if slot not in used_slots)
        rows.to(self._empty.schema).write.mode("overwrite").parquet(self._folder(slot))
        marker = {
            "batch_no": batch_no,
            "layers": [
                *prior_layers,
                _Layer(slot, self._scan(slot).count() if self.key else 0),
            ],
        }
        self._files.commit_text(
            f"{self._folder(slot)}/{_BATCH_MARKER}", json.dumps(marker)
        )

    def _scan(self, slot: int) -> DataFrame:
        return self.spark.read.schema(self._empty.schema).parquet(self._folder(slot))

    def _folder(self, slot: int) -> str:
        return f"{self.root}/result-{slot}"
