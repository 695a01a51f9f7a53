"""Distributed exact medians. Spark's built-in ``median`` keeps all distinct values of a group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide, when

from meterworks.operators.running import running_sums
from meterworks.runtime import broadcast_if_small, checkpoint


def grouped_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return ``group_cols`` and ``median`` for each group with at least one non-null value.

    An even count gives the mean of the two middle values. ``weight`` names a column holding the number of
    observations each row represents. Equal values are aggregated into counts before sorting.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight or lit(1)).alias("_count"))
    )
    cumulative_df = running_sums(
        counts_df, [value_col], {"seen": col("_count")}, group_cols
    )
    running_count = col("seen")
    total = col("total_seen")
    middle_df = cumulative_df.filter(
        (2 * running_count >= total) & (2 * (running_count - col("_count")) <= total)
    )
    return middle_df.groupBy(*group_cols).agg(
        avg(col(value_col).cast("double")).alias("median")
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the medians of several columns in one pass, keeping the original column names."""
    numeric_df = df.select(*group_cols, *(col(name).cast("double") for name in columns))
    medians_df = grouped_medians(
        numeric_df.unpivot(list(group_cols), list(columns), "_column", "_value"),
        [*group_cols, "_column"],
        "_value",
    )
    return medians_df.groupBy(*group_cols).agg(
        *(
            F.max(when(col("_column") == name, col("median"))).alias(name)
            for name in columns
        )
    )


def with_ratio_to_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` as ``value_col`` divided by its group median, or null if the median is missing or 0."""
    df = checkpoint(df)
    medians_df = broadcast_if_small(grouped_medians(df, [group_col], value_col))
    return df.join(medians_df, group_col, "left").select(
        *df.columns, try_divide(value_col, "median").alias(output_col)
    )
