"""Identify the few rows of a daily series that need deduplication or a join, so that only those are shuffled.

The days of each (id, month) are encoded as one bitmask. Masks are pre-aggregated inside each scan task, and show
which keys are duplicated and which are already stored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from meterworks.operators.joins import flag_members
from meterworks.operators.key_filter import KeyBloomFilter, bit_mask
from meterworks.runtime import disable_broadcast, materialise_to_parquet


class DailyKeyProfile:
    """Profiles rows by their (id, day) ``key``, optionally comparing them with ``stored_keys``.

    ``doubtful`` is a Bloom filter of the keys that need an exact check: duplicates, and keys whose stored status
    differs from the majority in their month. Any other key is unique, and its stored status follows from its month.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        stored_keys: DataFrame | None = None,
        scratch_dir: str | None = None,
    ):
        id_col, date_col = key
        self._rows, self._stored = rows, stored_keys
        masks_df = materialise_to_parquet(
            _build_day_bitmasks(rows, stored_keys, id_col, date_col),
            scratch_dir,
            compact=True,
        )

        day_counts = (
            F.sum(bit_count(name)).alias(name) for name in ("repeated", "stored", "new")
        )
        monthly_stats = masks_df.groupBy("month").agg(*day_counts).collect()
        mostly_stored_months = [
            row.month for row in monthly_stats if row.stored > row.new
        ]
        self._is_stored = coalesce(
            unix_date(trunc(date_col, "month")).isin(mostly_stored_months), lit(False)
        )

        minority_mask = when(
            col("month").isin(mostly_stored_months), col("new")
        ).otherwise(col("stored"))
        candidate_keys = (
            masks_df.select(
                id_col, "month", minority_mask.bitwiseOR(col("repeated")).alias("days")
            )
            .filter("days != 0")
            .withColumn("offset", explode(sequence(lit(0), lit(30))))
            .filter(bit_get("days", "offset") == 1)
            .select(
                id_col,
                date_from_unix_date(col("month") + col("offset")).alias(date_col),
            )
        )
        self.doubtful = KeyBloomFilter(
            candidate_keys,
            sum(row.repeated + min(row.stored, row.new) for row in monthly_stats),
        )

    def firsts(
        self,
        deduplicate: Callable[[DataFrame], DataFrame],
        transform_unique: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return one row per key with ``n_copies`` and, if stored keys were given, an ``is_stored`` flag.

        Rows that pass the Bloom filter go through ``deduplicate``, which must add ``n_copies``. The rest are known
        to be unique and go through ``transform_unique``.
        """
        deduplicated_df = deduplicate(self.doubtful.candidates(self._rows))
        unique_df = transform_unique(self.doubtful.others(self._rows)).withColumn(
            "n_copies", lit(1).cast("bigint")
        )
        if self._stored is not None:
            deduplicated_df = flag_members(
                deduplicated_df,
                disable_broadcast(self.doubtful.candidates(self._stored)),
                "is_stored",
            )
            unique_df = unique_df.withColumn("is_stored", self._is_stored)
        return deduplicated_df.unionByName(unique_df)


def _build_day_bitmasks(
    rows: DataFrame, stored_keys: DataFrame | None, id_col: str, date_col: str
) -> DataFrame:
    """Build bitmasks of the ``stored``, ``new`` and possibly ``repeated`` days for each (id, month) in ``rows``."""
    month_start = trunc(date_col, "month")
    month = unix_date(month_start).alias("month")
    day_bit = bit_mask(zeroifnull(datediff(date_col, month_start)))
    bits_df = rows.select(
        id_col, month, day_bit.alias("bit"), lit(0).cast("bigint").alias("stored_bit")
    )
    if stored_keys is not None:
        stored_bits_df = stored_keys.dropna().select(
            id_col, month, day_bit.alias("stored_bit")
        )
        bits_df = bits_df.unionByName(stored_bits_df, allowMissingColumns=True)
    masks_df = bits_df.groupBy(id_col, "month").agg(
        count("bit").alias("n_rows"),
        bit_or("bit").alias("seen"),
        bit_xor("bit").alias("odd"),
        bit_or("stored_bit").alias("known"),
    )
    # XOR only detects days with an even row count. If two rows for each of those and one for each other day do not
    # account for all rows, the extra duplicates could be on any day, so flag every day seen in the month.
    duplicates_expr = "if(n_rows = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen) AS repeated"
    return masks_df.filter("n_rows > 0").selectExpr(
        id_col,
        "month",
        duplicates_expr,
        "seen & known AS stored",
        "seen & ~known AS new",
    )
