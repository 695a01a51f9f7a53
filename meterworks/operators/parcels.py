"""Repartition large numbers of narrow rows as compressed Parquet batches to reduce shuffle size."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Approximate amount of input that a task buffers at a time.
CHUNK_BYTES = 32 << 20

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_decimal_as_integer": True,
}
_BATCH_ROWS = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repartition_in_batches(rows: DataFrame, n_partitions: int, part: str) -> DataFrame:
    """Repartition ``rows`` by the partition id in the non-null column ``part``, and drop that column."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            partition_ids = chunk[part].to_numpy()
            order = partition_ids.argsort(kind="stable")
            sorted_chunk = chunk.drop_columns(part).take(order)
            runs = np.unique(
                partition_ids[order], return_index=True, return_counts=True
            )
            for partition_id, start, size in zip(*runs, strict=True):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    sorted_chunk.slice(start, size), sink, **_PARQUET_WRITE_OPTIONS
                )
                yield pa.record_batch(
                    {
                        "part": np.array([partition_id], "i4"),
                        "rows": [sink.getvalue().to_pybytes()],
                    }
                )

    def deserialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["rows"]:
                yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                    _BATCH_ROWS, use_threads=False
                )

    serialised_df = rows.mapInArrow(
        serialise_batches, "part int, rows binary"
    ).repartitionById(n_partitions, "part")
    return serialised_df.mapInArrow(deserialise_batches, rows.drop(part).schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
