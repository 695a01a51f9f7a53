"""Aggregate a large input by multiple grouping sets in a single pass."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterworks.runtime import checkpoint

_GROUPING_COLUMN = "_grouping"


def aggregate_grouping_sets(
    df: DataFrame, groupings: Sequence[Sequence[str]], *aggregates: Column
) -> list[DataFrame]:
    """Return ``df.groupBy(*grouping).agg(*aggregates)`` for each grouping, computed in one pass and checkpointed.

    Joins upstream of ``df`` run only once. Null is a valid key value. Each grouping needs at least one column.
    """
    keys = list(dict.fromkeys(chain(*groupings)))
    grouping_sets = list(
        {frozenset(grouping): list(grouping) for grouping in groupings}.values()
    )
    grouped_df = checkpoint(
        df.groupingSets(grouping_sets, *keys).agg(
            *aggregates, F.grouping_id().alias(_GROUPING_COLUMN)
        )
    )
    measure_cols = grouped_df.columns[len(keys) : -1]

    def select_grouping_set(grouping: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )
        return grouped_df.filter(col(_GROUPING_COLUMN) == grouping_id).select(
            *grouping, *measure_cols
        )

    return [select_grouping_set(grouping) for grouping in groupings]
