"""Deterministic offset pagination for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterworks.operators.running import with_row_number

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000

# A top-k query buffers the skipped rows in every task, so larger offsets fall back to a distributed sort.
MAX_TOP_K_OFFSET = 20_000


def page(
    df: DataFrame,
    sort_key: Sequence[str],
    skip: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return up to ``limit`` rows starting at offset ``skip``, ordered by the unique ``sort_key``.

    ``row_no`` is the 1-based position in the whole table, so consecutive pages have no overlaps or
    gaps. A page past the end is empty.
    """
    if skip < 0:
        raise ValueError(f"skip must not be negative, got {skip}")
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_SIZE}, got {limit}")

    if skip > MAX_TOP_K_OFFSET:
        page_df = with_row_number(df, sort_key, "row_no").filter(
            col("row_no").between(skip + 1, skip + limit)
        )
    else:
        row_number = F.row_number().over(Window.orderBy(*sort_key)).cast("bigint")
        page_df = (
            df.orderBy(*sort_key)
            .offset(skip)
            .limit(limit)
            .withColumn("row_no", row_number + skip)
        )
    return page_df.orderBy(*sort_key).select("row_no", *df.columns)
