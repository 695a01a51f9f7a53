"""Remove passages that occur more than once, using one set of Aho-Corasick automata per shard of documents.

Documents are shuffled once into shards of a few megabytes, which every step below reuses. Each word has a global
position (the ``place`` column) that packs its shard id and its offset within the shard.

1. Compute each window's anchor (minimizer): the minimum hash of its short n-grams, usually shared by adjacent
   windows. A window whose anchor is in no other shard cannot be repeated there. This prunes most of the corpus
   using a twelfth of the rows.
2. Fingerprint the remaining windows and match each to one position in another shard with the same fingerprint.
3. Merge consecutive matches into passages, extract them and send them to the requesting shards.
4. In each shard, compile the received and locally repeated passages into automata and scan all its documents.
   A passage is confirmed by a byte-for-byte match at a position other than its origin.

A shard receives only passages it is likely to contain, so automaton size and scan count do not grow with the corpus.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterworks.llm.arrays import (
    span_mask,
    hash_runs,
    list_array,
    rolling_min,
    parent_indices,
    row_sums,
    run_offsets,
    struct_array,
)
from meterworks.llm.batches import (
    as_bytes,
    slice_by_size,
    unique_column_name,
    expand_struct,
)
from meterworks.llm.words import VERBATIM_TABLE, split_words
from meterworks.runtime import broadcast_if_small, materialise_to_parquet

SHARD_BYTES = 4 << 20

_POSITION_BITS = 32
_AUTOMATON_BYTES = 2 << 20
# Split passages at fixed intervals so that documents quoting overlapping ranges request the same passages.
_PASSAGE_GRID = 128
_RESULT_SCHEMA = "struct<text: binary, n_words: long, n_removed: long, removed_spans: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    The full ``text`` is split on ASCII whitespace. All occurrences are removed, within and across documents, and
    duplicate rows count as repeats. Repeats are detected on the original input only. ``text`` becomes the remaining
    words joined with a single space, or an empty string if it was null. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open word ranges), overwriting existing columns with those names. The row count is
    unchanged, and ``doc_id`` may be null or duplicated. A 64-bit fingerprint collision can cause a false negative,
    but never a false positive.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    shards = _assign_shards(docs, shard_bytes)
    by_shard = shards.groupBy("shard")

    def apply_per_shard(
        func, side_input: DataFrame, schema: str | StructType
    ) -> DataFrame:
        cogrouped = by_shard.cogroup(side_input.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(_Shard(rows, window), side_rows), schema
        )

    anchors = by_shard.applyInArrow(
        lambda rows: _Shard(rows, window).anchors(), "hash long, place long"
    )
    shared_anchors = _find_cross_shard_matches(anchors).drop("origin")
    fingerprints = apply_per_shard(
        _Shard.fingerprints, shared_anchors, "hash long, place long"
    )
    requests = (
        _find_cross_shard_matches(fingerprints)
        .groupBy("shard")
        .applyInArrow(
            lambda matches: _build_passage_requests(matches, window),
            "shard long, origin long, n_words long",
        )
    )
    requested_spans = requests.select(
        _shard_of("origin"), "origin", "n_words"
    ).distinct()
    passages = apply_per_shard(
        _Shard.cut, requested_spans, "origin long, n_words long, passage binary"
    )
    remote_passages = requests.join(passages, ["origin", "n_words"]).select(
        "shard", "passage"
    )

    result_col = unique_column_name(docs, "result")
    schema = StructType(
        [shards.schema["given"], *StructType.fromDDL(f"result {_RESULT_SCHEMA}")]
    )
    cleaned = apply_per_shard(_Shard.clean, remote_passages, schema).select(
        "given.*", col("result").alias(result_col)
    )
    return (
        expand_struct(cleaned, col(result_col))
        .drop(result_col)
        .withColumn("text", col("text").cast("string"))
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return (shard, text, given), where ``given`` is a struct of the passthrough columns.

    Identical texts go to the same shard, except for hot keys, which are salted to avoid skew.
    """
    # A placeholder preserves the column order without shuffling the text twice.
    passthrough = struct("*").withField("text", lit(False)).alias("given")
    rows = docs.select(
        col("text").cast("string").alias("text"),
        xxhash64("doc_id").alias("salt"),
        passthrough,
    )
    rows = rows.withColumn("text_hash", xxhash64("text"))
    row_bytes = coalesce(octet_length("text"), lit(0)) + 64
    sizes = materialise_to_parquet(
        rows.groupBy("text_hash").agg(F.sum(row_bytes).alias("size"))
    )
    n_shards = math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / shard_bytes)

    hot_keys = sizes.select(
        "text_hash", ceil(4 * col("size") / shard_bytes).alias("n_parts")
    ).filter("n_parts > 1")
    shard = pmod(xxhash64("text_hash", pmod("salt", "n_parts")), lit(n_shards))
    return rows.join(broadcast_if_small(hot_keys), "text_hash", "left").select(
        shard.alias("shard"), "text", "given"
    )


def _shard_of(place: str) -> Column:
    return shiftright(place, _POSITION_BITS).alias("shard")


def _find_cross_shard_matches(hashes: DataFrame) -> DataFrame:
    """Return (shard, place, origin) for hashes found in multiple shards. Assumes hashes are unique per shard."""
    first, last = (
        agg_func("place").over(Window.partitionBy("hash"))
        for agg_func in (F.min, F.max)
    )
    origin = when(first == col("place"), last).otherwise(first).alias("origin")
    return hashes.select(_shard_of("place"), "place", origin).filter("origin != place")


def _build_passage_requests(matches: pa.Table, window: int) -> pa.Table:
    matches = matches.sort_by("place")
    origins, n_words = _merge_windows(
        matches["place"].to_numpy(), matches["origin"].to_numpy(), window
    )
    return pa.table(
        {
            "shard": matches["shard"][: len(origins)],
            "origin": origins,
            "n_words": n_words,
        }
    )


def _merge_windows(
    positions: np.ndarray, origins: np.ndarray, window: int
) -> np.ndarray:
    """Merge windows that are consecutive in both position and origin into distinct (origin, word count) spans."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(positions) != 1)
        | (np.diff(origins) != 1)
        | (origins[1:] % _PASSAGE_GRID == 0)
    )
    offsets = np.flatnonzero(is_boundary)
    return np.unique(
        np.stack([origins[offsets[:-1]], np.diff(offsets) + window - 1]), axis=1
    )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each hash."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return run_offsets(np.maximum.accumulate(codes))[codes]


class _Shard:
    """A shard's documents, sorted by text so that word positions are deterministic across tasks and retries."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by("text")
        self.window = window
        self.words = split_words(as_bytes(self.rows["text"]), VERBATIM_TABLE)
        self.first_place = rows["shard"][0].as_py() << _POSITION_BITS

    def anchors(self) -> pa.Table:
        """Return each distinct anchor with the global position of its first window."""
        anchors, runs = self._anchor_runs()
        first_indices = np.unique(_first_occurrence_indices(anchors))
        return self._placed(anchors[first_indices], self._starts[runs[first_indices]])

    def fingerprints(self, shared_anchors: pa.Table) -> pa.Table:
        """Return the fingerprint and first global position of each distinct window with a shared anchor."""
        anchors, runs = self._anchor_runs()
        is_shared = np.isin(
            self.first_place + self._starts[runs[_first_occurrence_indices(anchors)]],
            shared_anchors["place"],
        )
        starts = self._starts[np.repeat(is_shared, np.diff(runs))]
        fingerprints = hash_runs(self._hashes, self.window)[starts]
        is_first = _first_occurrence_indices(fingerprints) == np.arange(len(starts))
        return self._placed(fingerprints[is_first], starts[is_first])

    def cut(self, requests: pa.Table) -> pa.Table:
        """Extract the passages requested by other shards."""
        passages = self._phrases(
            requests["origin"].to_numpy() - self.first_place,
            requests["n_words"].to_numpy(),
        )
        return requests.select(["origin", "n_words"]).append_column("passage", passages)

    def clean(self, remote_passages: pa.Table) -> pa.Table:
        """Return the shard's rows with all confirmed repeated passages removed."""
        origins = self._starts[
            _first_occurrence_indices(
                hash_runs(self._hashes, self.window)[self._starts]
            )
        ]
        is_repeat = origins != self._starts
        local_passages = self._phrases(
            *_merge_windows(self._starts[is_repeat], origins[is_repeat], self.window)
        )
        # A local passage always matches at its own origin, so it needs a second occurrence.
        min_counts = dict.fromkeys(local_passages.to_pylist(), 2) | dict.fromkeys(
            remote_passages["passage"].to_pylist(), 1
        )
        is_removed = np.zeros(self.words.total, bool)
        for starts, ends in self._occurrences(
            list(min_counts), np.array(list(min_counts.values()))
        ):
            is_removed |= span_mask(starts, ends, self.words.total)
        result = struct_array(
            text=self.words.joined(~is_removed).cast(pa.binary()),
            n_words=self.words.counts,
            n_removed=row_sums(is_removed, self.words.bounds),
            removed_spans=self._spans(is_removed),
        )
        return pa.Table.from_arrays([self.rows["given"], result], ["given", "result"])

    def _occurrences(
        self, passages: list[bytes], min_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word spans (starts, ends) of passages that occur at least ``min_counts`` times."""
        words = self.words
        text = " " + words.data.tobytes().decode("latin-1")
        lengths = np.array([passage.count(b" ") + 1 for passage in passages])
        for batch in slice_by_size(
            [len(passage) for passage in passages], _AUTOMATON_BYTES
        ):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for passage_id, passage in enumerate(passages[batch], batch.start):
                automaton.add_word(f" {passage.decode('latin-1')} ", passage_id)
            automaton.make_automaton()
            last_byte_indices, passage_ids = np.fromiter(
                automaton.iter(text), (np.int64, 2)
            ).T
            ends = np.searchsorted(words.starts, last_byte_indices)
            starts = ends - lengths[passage_ids]
            valid = ends <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            valid &= (
                np.bincount(passage_ids[valid], minlength=len(min_counts)) >= min_counts
            )[passage_ids]
            yield starts[valid], ends[valid]

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.hashes()

    @cached_property
    def _starts(self) -> np.ndarray:
        return self.words.windows(self.window)[0]

    def _anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the window anchors, returning each run's anchor and the run offsets."""
        width = math.ceil(self.window / 3)
        anchors = rolling_min(hash_runs(self._hashes, width), self.window - width + 1)[
            self._starts
        ]
        runs = run_offsets(anchors)
        return anchors[runs[:-1]], runs

    def _placed(self, hashes: np.ndarray, positions: np.ndarray) -> pa.Table:
        return pa.table(
            {"hash": hashes.view(np.int64), "place": self.first_place + positions}
        )

    def _phrases(self, starts: np.ndarray, n_words: np.ndarray) -> pa.ChunkedArray:
        chunks = [
            self.words.phrases(starts[batch], n_words[batch])
            for batch in slice_by_size(8 * n_words)
        ]
        return pc.cast(pa.chunked_array(chunks, pa.large_binary()), pa.binary())

    def _spans(self, is_removed: np.ndarray) -> pa.ListArray:
        bounds = self.words.bounds
        text_indices = parent_indices(self.words.bounds)
        runs = run_offsets(2 * text_indices + is_removed)
        starts = runs[:-1][is_removed[runs[:-1]]]
        ends = runs[1:][is_removed[runs[:-1]]]
        offsets = bounds[text_indices[starts]]
        return list_array(
            struct_array(start=starts - offsets, end=ends - offsets),
            np.searchsorted(starts, bounds),
        )
