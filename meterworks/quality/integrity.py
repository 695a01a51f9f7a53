"""Constraint, primary key and referential integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from meterworks.operators.daily_keys import DailyKeyProfile
from meterworks.operators.rules import violations
from meterworks.quality.constraints import declared_rules, serving_rules
from meterworks.schemas import Table


def find_check_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per input line, column and violated schema rule. A value can violate several rules."""
    return violations(raw_df, declared_rules(table), _table_name(table), "line_no")


def find_serving_violations(stored_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per stored row and column that is ``missing`` or ``invalid`` under the serving rules."""
    violations_df = violations(
        stored_df, serving_rules(table), _table_name(table), *key_columns(table)
    )
    return violations_df.withColumnRenamed("rule_name", "problem")


def find_key_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per primary key in the input that contains a null or is duplicated.

    ``n_versions`` is 1 for exact duplicates and greater than 1 if the rows conflict.
    """
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in table.key))
    if table.date_key:
        non_null_key_df = raw_df.filter(~has_null_key)
        possible_duplicates = DailyKeyProfile(
            non_null_key_df, (table.text_key, table.date_key)
        ).doubtful
        raw_df = possible_duplicates.candidates(non_null_key_df).unionByName(
            raw_df.filter(has_null_key)
        )
    version_counts = raw_df.groupBy(
        *(name for name in table.columns if name != "line_no")
    ).agg(count("*").alias("n_rows"), F.min("line_no").alias("first_line_no"))
    key_counts = version_counts.groupBy(*table.key).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_line_no").alias("first_line_no"),
    )
    return key_counts.filter(has_null_key | (col("n_rows") > 1)).select(
        _table_name(table),
        *key_columns(table),
        when(has_null_key, "null_key").otherwise("repeated").alias("problem"),
        "n_rows",
        "n_versions",
        "first_line_no",
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the non-null foreign keys missing from the parent table, with their row counts in ``n_rows``."""
    # Aggregating a union avoids both a join's sort buffers and broadcasting all parent keys to each task.
    tagged_keys = child_df.select(key_col, lit(False).alias("is_parent")).union(
        parent_df.select(key_col, lit(True))
    )
    key_counts = (
        tagged_keys.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(count("*").alias("n_rows"), bool_or("is_parent").alias("known"))
    )
    return key_counts.filter("NOT known").drop("known")


def key_columns(table: Table) -> tuple[Column, Column]:
    """Return the table's key as ``key_text`` and ``key_on``, so all tables share one report schema."""
    date_key = col(table.date_key) if table.date_key else lit(None).cast("date")
    return col(table.text_key).alias("key_text"), date_key.alias("key_on")


def _table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")
