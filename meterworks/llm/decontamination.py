"""Detects benchmark contamination in training documents using word-level Wu-Manber search."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from meterworks.llm.arrays import (
    lengths_to_offsets,
    span_mask,
    list_array,
    parent_indices,
    concat_ranges,
    struct_array,
)
from meterworks.llm.batches import (
    as_bytes,
    document_key,
    join_document_results,
    apply_text_udf,
    slice_by_size,
    unique_column_name,
    expand_struct,
)
from meterworks.llm.words import ALPHANUMERIC_TABLE, Words, split_words
from meterworks.llm.wu_manber import WuManber
from meterworks.runtime import materialise_to_parquet

SHARD_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each full ``text`` that match a window of a ``benchmark`` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item; a shorter item is a single window. Adds ``n_words``, ``hit_words`` (zero-based
    positions), ``item_ids`` (distinct, as sorted strings) and ``contaminated``, overwriting existing columns with
    those names. The row count is unchanged. Null and empty texts have no words, in both inputs. An item with a null
    id still flags words but is omitted from ``item_ids``.

    A benchmark of up to ``shard_bytes`` is sent to every task, avoiding a shuffle. A larger one is split into shards
    of about that size, each requiring one pass over the documents, and the results are joined back on ``doc_id``.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter("text != ''")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if total_bytes <= shard_bytes:
        annotated_docs = expand_struct(docs, _match_benchmark(items, window))
    else:
        temp_column = unique_column_name(docs, "findings")
        matches = _match_benchmark_by_shard(
            docs, items.distinct(), window, math.ceil(total_bytes / shard_bytes)
        )
        annotated_docs = expand_struct(
            join_document_results(docs, matches, temp_column), col(temp_column)
        ).drop(temp_column)
    return annotated_docs.withColumn("contaminated", size("hit_words") > 0)


def _match_benchmark(items: DataFrame, window: int) -> Column:
    index = BenchmarkIndex(items.toArrow(), window)
    return apply_text_udf(
        index.find, "n_words long, hit_words array<int>, item_ids array<string>"
    )


def _match_benchmark_by_shard(
    docs: DataFrame, items: DataFrame, window: int, n_shards: int
) -> DataFrame:
    def match_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        matches = docs.select(
            document_key().alias("document"),
            _match_benchmark(shard_items, window).alias("found"),
        )
        matches = matches.select("document", "found.*")
        # Keep all rows for the first shard so that uncontaminated documents also get a word count.
        return materialise_to_parquet(
            matches.filter(size("hit_words") > 0) if shard else matches
        )

    def merge_arrays(name: str) -> Column:
        return array_sort(array_distinct(flatten(collect_set(name)))).alias(name)

    shard_matches = reduce(DataFrame.union, map(match_shard, range(n_shards)))
    return shard_matches.groupBy("document").agg(
        F.max("n_words").alias("n_words"),
        merge_arrays("hit_words"),
        merge_arrays("item_ids"),
    )


class BenchmarkIndex:
    """An index of benchmark item windows, with one matcher per length so a short item cannot limit every shift."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()
        words = split_words(as_bytes(items["text"]), ALPHANUMERIC_TABLE)
        lengths = np.minimum(words.counts, window)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], n_windows)
            self.windows.append(
                _WindowIndex(words, starts, length, np.repeat(item_indices, n_windows))
            )

    def find(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        word_to_text = parent_indices(words.bounds)
        is_hit = np.zeros(words.total, bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for window_index in self.windows:
            starts, pattern_ids = window_index.matcher.search(words)
            is_hit |= span_mask(
                starts, starts + window_index.matcher.length, words.total
            )
            text_item_pairs.append(
                window_index.items_seen(word_to_text[starts], pattern_ids)
            )
        hits = np.flatnonzero(is_hit)
        text_indices, item_indices = _unpack(np.unique(np.concatenate(text_item_pairs)))
        positions = (hits - words.bounds[word_to_text[hits]]).astype(np.int32)
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(positions, np.searchsorted(hits, words.bounds)),
            item_ids=list_array(
                self.item_ids.take(item_indices),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
        )


class _WindowIndex:
    """An index of the distinct windows of one length, mapping each to the items that contain it."""

    def __init__(
        self, words: Words, starts: np.ndarray, length: int, item_indices: np.ndarray
    ):
        sizes = words.starts[starts + length] - words.starts[starts]
        phrases = pa.concat_arrays(
            [words.phrases(starts[chunk], length) for chunk in slice_by_size(sizes)]
        )
        pattern_ids = phrases.dictionary_encode().indices.to_numpy()
        pattern_starts = starts[np.unique(pattern_ids, return_index=True)[1]]
        self.matcher = WuManber(words, pattern_starts, length)
        pair_pattern_ids, self.items = _unpack(
            np.unique(_pack(pattern_ids, item_indices)[item_indices >= 0])
        )
        self.bounds = lengths_to_offsets(
            np.bincount(pair_pattern_ids, minlength=len(pattern_starts))
        )

    def items_seen(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        """Convert (text, pattern) matches into packed (text, item) index pairs."""
        text_indices, pattern_ids = _unpack(np.unique(_pack(text_indices, pattern_ids)))
        n_items = self.bounds[pattern_ids + 1] - self.bounds[pattern_ids]
        return _pack(
            np.repeat(text_indices, n_items),
            self.items[concat_ranges(self.bounds[pattern_ids], n_items)],
        )


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _unpack(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << 32)
