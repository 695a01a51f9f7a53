"""Row numbers and running sums over groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from meterworks.operators.joins import null_safe_join
from meterworks.runtime import broadcast_if_small, checkpoint

_RANGE_COLUMN = "_range"


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``total_<name>`` for each measure.

    Measures must be non-null and ``order_by`` unique within a group. Summing ``lit(1)`` gives 1-based row numbers.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned and each
    partition is summed independently, then offset by the subtotals of the preceding ones. Range boundaries
    are sampled, so a checkpoint keeps the partitioning stable across both passes and any retries.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(*by, _RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_exprs = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }

    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution coalesced the data into one partition, so no offsets are needed.
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total_exprs = {
            f"total_{name}": F.sum(measure).over(group_window)
            for name, measure in measures.items()
        }
        result_df = partitioned_df.withColumns(sum_exprs | total_exprs)
    else:
        offsets_df = broadcast_if_small(
            _compute_range_offsets(partitioned_df, measures, by)
        )
        result_df = null_safe_join(
            partitioned_df.withColumns(sum_exprs), offsets_df, [*by, _RANGE_COLUMN]
        ).withColumns({name: col(name) + col(f"_before_{name}") for name in measures})
    return result_df.select(
        *df.columns, *measures, *(f"total_{name}" for name in measures)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column ``output_col``."""
    return running_sums(df, order_by, {output_col: lit(1)}, by).drop(
        f"total_{output_col}"
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Return the sum of all preceding partitions and the group total for each group and range partition."""
    subtotals_df = partitioned_df.groupBy(*by, _RANGE_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    running_window = (
        Window.partitionBy(*by)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals_df.select(
        *by,
        _RANGE_COLUMN,
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
