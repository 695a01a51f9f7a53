"""Join helpers for cases that Spark's ``on=[names]`` form does not cover."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null keys treated as equal, as in ``groupBy``, keeping the left key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def flag_members(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys_df`` on all its columns. Keys must be distinct."""
    joined_df = df.join(
        keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
