"""Helpers for processing columns in Arrow batches and adding the results to the input DataFrame."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from meterworks.llm.arrays import lengths_to_offsets, run_offsets

# Vectorised code uses tens of bytes of memory per byte of text, so slices are capped at this size plus at most one row.
SLICE_BYTES = 1 << 20


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def decode_texts(texts: pa.LargeBinaryArray) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def slice_by_size(
    sizes: np.ndarray | pa.Array, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Group consecutive rows into slices with a total size of about ``limit``, never splitting a row."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(np.asarray(sizes))[:-1] // limit)
        )
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.LargeBinaryArray]]:
    """Yield size-bounded batch slices, each paired with its ``text`` column as bytes."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        for row_slice in slice_by_size(pc.binary_length(texts)):
            yield batch[row_slice], texts[row_slice]


def apply_text_udf(
    func: Callable[[pa.LargeBinaryArray], pa.Array | pa.ChunkedArray],
    return_type: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Only that column is sent to Python workers."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(as_bytes, batches):
            for row_slice in slice_by_size(pc.binary_length(texts), limit):
                yield from pa.chunked_array(func(texts[row_slice])).chunks
        _release_unused_memory()

    # Mark the UDF nondeterministic so the optimiser does not inline it into filters and evaluate it twice.
    return arrow_udf(evaluate, return_type).asNondeterministic()(
        col(column).cast("string")
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by the integer column ``key``."""
    group_batches, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if group_batches and keys[start] != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch[start:end])
            current_key = keys[start]
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash.

    The hash distinguishes documents with null or duplicate ids, and the id spreads duplicate texts across partitions.
    """
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def join_document_results(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` on its ``document`` key, adding its other columns as struct ``name`` (null if unmatched)."""
    join_key = unique_column_name(docs, "document")
    nested = results.select(
        col("document").alias(join_key),
        F.struct(*results.drop("document").columns).alias(name),
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(nested, join_key, "left")
        .drop(join_key)
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Reused Python workers would otherwise hold their peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
