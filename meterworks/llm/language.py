"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three, including word boundaries. A text is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from meterworks.llm.arrays import struct_array
from meterworks.llm.batches import (
    decode_texts,
    apply_text_udf,
    iter_text_slices,
    expand_struct,
)
from meterworks.llm.words import SPACE

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_PROFILE_ROWS = 1_000_000

_CODE_POINT_BITS = 21
_CHARACTERS_PER_CHUNK = 1 << 16


def learn_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Count the n-grams in ``text`` per ``lang`` and return (lang, ngram, rank), with zero-based ranks.

    Each n-gram is encoded by packing its code points into one integer; frequency ties go to the smaller value. Rows
    with a null language or no letters are ignored, and duplicate rows are counted each time.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    counts = labelled.mapInArrow(_count_by_language, "lang string, ngram long, n long")
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "ngram")
    return (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= profile_size)
        .select("lang", "ngram", (col("place") - 1).alias("rank"))
    )


def identify_language(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based only on its full ``text``.

    The score, from 0 to 1, is the relative distance margin between the nearest and second-nearest languages. Ties
    score 0 and go to the language that sorts first. Null texts, texts with no letters, and all texts if there are
    no profiles, get ``und`` with score 0. The row count is unchanged, and existing columns with these two names are
    overwritten.
    """
    table = (
        profiles.filter(col("rank") < profile_size)
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles exceed {MAX_PROFILE_ROWS} rows; use fewer languages or shorter profiles"
        )
    return expand_struct(
        docs,
        apply_text_udf(
            _Profiles(table, profile_size).identify, "lang_pred string, score double"
        ),
    )


class _Profiles:
    """A lookup table of n-gram ranks per language. The last row is a sentinel for unknown n-grams."""

    def __init__(self, table: pa.Table, size: int):
        self.size = size
        self.languages = sorted(table["lang"].unique().to_pylist())
        vocabulary, rows = np.unique(table["ngram"].to_numpy(), return_inverse=True)
        self.ngrams = np.append(vocabulary, np.iinfo(np.int64).max)
        # Missing n-grams default to a rank large enough to always incur the maximum penalty.
        self.ranks = np.full(
            (len(self.ngrams), len(self.languages)),
            2 * size,
            np.min_scalar_type(2 * size),
        )
        columns = pc.index_in(
            table["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()
        self.ranks[rows, columns] = table["rank"].to_numpy()

    def identify(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        languages, scores = zip(*map(self._nearest, decode_texts(texts)), strict=True)
        return struct_array(lang_pred=pa.array(languages), score=pa.array(scores))

    def _nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.ngrams, profile)
        rows[self.ngrams[rows] != profile] = -1
        rank_diffs = np.abs(self.ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self.size).sum(axis=0).tolist()
        nearest, second_nearest, *_ = sorted([*distances, self.size * len(profile)])
        return self.languages[distances.index(nearest)], (
            second_nearest - nearest
        ) / max(second_nearest, 1)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and their counts. Long texts are processed in chunks."""
    padded = f" {text.lower()}  "
    starts = range(0, len(padded) - 2, _CHARACTERS_PER_CHUNK)
    chunk_counts = [
        _count_chunk_ngrams(padded[start : start + _CHARACTERS_PER_CHUNK + 2])
        for start in starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters, which overlap with the next chunk."""
    characters = np.frombuffer(chunk.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), SPACE).astype(np.int64)
    unigrams = code_points[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | code_points[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    in_word_ngrams = [
        unigrams[is_letter[:-2]],
        bigrams[is_letter[:-2] | is_letter[1:-1]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(in_word_ngrams), return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        for language in batch["lang"].unique():
            ngrams, counts = _count_ngrams(
                " ".join(decode_texts(texts.filter(pc.equal(batch["lang"], language))))
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )
