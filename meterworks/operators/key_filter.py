"""Bloom filter that prunes non-matching rows before a shuffle, for key sets of any size."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from meterworks.runtime import MAX_BROADCAST_ROWS, checkpoint

# These values give a false positive rate of about 1%.
KEYS_PER_SLOT = 24
_WORDS_PER_SLOT = 4


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


class KeyBloomFilter:
    """A Bloom filter sized for about ``n_keys`` keys, stored as a broadcastable table. Nulls compare equal.

    It has no false negatives, and excess keys only raise the false positive rate. An exact check must always follow.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int):
        n_slots = min(n_keys // KEYS_PER_SLOT + 1, MAX_BROADCAST_ROWS)
        key_hash = xxhash64(*keys_df.columns)
        self._slot = shiftrightunsigned(key_hash, 6 * _WORDS_PER_SLOT) % n_slots
        self._bits = {
            f"_word_{n}": bit_mask(shiftright(key_hash, 6 * n).bitwiseAND(63))
            for n in range(_WORDS_PER_SLOT)
        }
        words = (bit_or(bit).alias(name) for name, bit in self._bits.items())
        self._slots = checkpoint(keys_df.groupBy(self._slot.alias("_slot")).agg(*words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus false positives. Rows with equal keys get the same result."""
        return self._where(rows, is_candidate=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of ``candidates``."""
        return self._where(rows, is_candidate=False)

    def _where(self, rows: DataFrame, is_candidate: bool) -> DataFrame:
        all_bits_set = reduce(
            operator.and_,
            (col(name).bitwiseAND(bit) != 0 for name, bit in self._bits.items()),
        )
        joined_df = rows.join(
            broadcast(self._slots), self._slot == col("_slot"), "left"
        )
        return joined_df.filter(
            coalesce(all_bits_set, lit(False)) == is_candidate
        ).select(*rows.columns)
