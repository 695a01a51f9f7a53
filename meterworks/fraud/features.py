"""Fraud features: one labelled row per meter, comparing its consumption with its own history and its peers.

Features use the full history, including the days after a fraud was detected, so metrics based on them measure
retrospective ranking. See ``drop_rule.find_early_alerts`` for how early a fraud would have been flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    row_number,
    shiftright,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from meterworks.functions.energy import to_hundredths
from meterworks.functions.stats import safe_divide
from meterworks.operators.joins import flag_members
from meterworks.operators.key_filter import KeyBloomFilter
from meterworks.operators.medians import column_medians, with_ratio_to_median
from meterworks.runtime import checkpoint, materialise_to_parquet
from meterworks.schemas import METERS, READINGS, TOTAL_KWH
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store

FEATURES_OUTPUT = "fraud_features"

# Number of readings in each edge window (the start and end of a meter's history) compared by the drop ratio.
EDGE_WINDOW_SIZE = 90

_COMPARISON_FEATURES = (
    "drop_ratio",
    "peer_ratio",
    "kwh_per_kva",
    "cv",
    "n_zero",
    "mean_kwh",
)

# Squares are split at this bit into high and low integers that are summed separately.
# This keeps the sum exact regardless of row order and avoids overflow.
_LOW_BITS = 36

_SUM_COLUMNS = ("total", "n_days", "n_zero", "squares_high", "squares_low")
_EDGE_WINDOWS = ("early", "late")


def ratio_of_means(
    total: Column, count: Column, base_total: Column, base_count: Column
) -> Column:
    """Return the ratio of two means using a single division, or null if either has no values or the base mean is 0."""
    return safe_divide(total * base_count, base_total * count)


def with_edge_window_flags(
    readings: DataFrame, window_size: int = EDGE_WINDOW_SIZE
) -> DataFrame:
    """Flag each meter's first and last ``window_size`` readings as ``is_early`` and ``is_late``.

    The windows are row-based, include null readings and may overlap. A meter has one row per day, so partition
    size is bounded by the date range. A downstream per-meter aggregation can reuse the shuffle.
    """
    date_window = Window.partitionBy("meter_id").orderBy("read_on")
    row_num = row_number().over(date_window)
    n_rows = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return readings.withColumns(
        {"is_early": row_num <= window_size, "is_late": row_num > n_rows - window_size}
    )


def meter_profiles(
    readings: DataFrame, window_size: int = EDGE_WINDOW_SIZE
) -> DataFrame:
    """Compute each meter's kWh mean, sample standard deviation, zero count, non-null count and ``drop_ratio``.

    ``drop_ratio`` is the late-window mean divided by the early-window mean, with windows defined as in
    ``with_edge_window_flags``. Readings are pre-aggregated by month on the map side. Individual readings are
    shuffled and sorted only for the two months that contain a meter's window boundaries.
    """
    daily_df = readings.select(
        "meter_id", trunc("read_on", "month").alias("month"), "read_on", "kwh"
    )
    partial_aggs_df = materialise_to_parquet(
        _compute_partial_aggregates(daily_df, window_size), compact=True
    )
    boundary_months_df = partial_aggs_df.filter("is_cut").select("meter_id", "month")
    candidates_df = KeyBloomFilter(
        boundary_months_df, boundary_months_df.count()
    ).candidates(daily_df)
    combined_df = candidates_df.unionByName(
        partial_aggs_df.drop("is_cut"), allowMissingColumns=True
    ).repartition("meter_id")

    sums = col("sums")
    row_num, n_rows = _running_and_total(
        count_if(sums.isNull()), ["meter_id", "month"], "read_on"
    )
    remainders = {
        edge: _running_and_total(
            F.max(sums[f"{edge}_rest"]), ["meter_id", "month"], "read_on"
        )[1]
        for edge in _EDGE_WINDOWS
    }
    in_window = {
        "early": row_num <= remainders["early"],
        "late": row_num > n_rows - remainders["late"],
    }
    edge_values_df = combined_df.withColumns(
        {edge: when(in_window[edge], col("kwh")) for edge in _EDGE_WINDOWS}
    )

    def aggregate_edge_window(edge: str) -> tuple[Column, Column]:
        total = F.sum(coalesce(sums[f"{edge}_total"], edge)).cast(TOTAL_KWH)
        return total, zeroifnull(F.sum(sums[f"{edge}_n_days"])) + F.count(edge)

    total, n_days, n_zero, squares_high, squares_low = (
        F.sum(sums[name]) for name in _SUM_COLUMNS
    )
    return edge_values_df.groupBy("meter_id").agg(
        safe_divide(total, n_days).alias("mean_kwh"),
        _sample_stddev(total, n_days, squares_high, squares_low).alias("std_kwh"),
        n_zero.alias("n_zero"),
        n_days.alias("n_days"),
        ratio_of_means(
            *aggregate_edge_window("late"), *aggregate_edge_window("early")
        ).alias("drop_ratio"),
    )


def with_fraud_label(df: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Add ``is_fraud``: 1 if the meter has any fraud case, regardless of status or date, otherwise 0."""
    flagged_df = flag_members(df, fraud_cases.select("meter_id").distinct(), "is_fraud")
    return flagged_df.withColumn("is_fraud", col("is_fraud").cast("int"))


def build_meter_features(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Build the consumption profile and ratio features for each meter in ``meters`` that has readings.

    ``cv`` is the coefficient of variation. ``peer_ratio`` is the meter's ``mean_kwh`` divided by the median
    ``mean_kwh`` for its usage type. Undefined ratios are null.
    """
    profiles = (
        meter_profiles(readings)
        .join(meters, "meter_id")
        .select(
            *(
                "meter_id",
                "mean_kwh",
                "std_kwh",
                "n_zero",
                "n_days",
                "kva",
                "usage_type",
            ),
            try_divide("std_kwh", "mean_kwh").alias("cv"),
            try_divide("mean_kwh", "kva").alias("kwh_per_kva"),
            "drop_ratio",
        )
    )
    return with_ratio_to_median(profiles, "usage_type", "mean_kwh", "peer_ratio")


def build_labelled_features(store: Store, fraud_cases: DataFrame) -> DataFrame:
    """Build labelled features for the store's meters. The result is checkpointed because every model reuses it."""
    return checkpoint(
        with_fraud_label(
            build_meter_features(store.read(READINGS), store.read(METERS)), fraud_cases
        )
    )


def export_features(
    store: Store, fraud_cases: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the labelled features to CSV, report meter and fraud counts, and return the saved data."""
    features_df = build_labelled_features(store, fraud_cases)
    counts_df = features_df.agg(
        F.count("*").alias("n_meters"), count_if(col("is_fraud") == 1).alias("n_frauds")
    )
    outputs.report(FEATURES_OUTPUT, counts_df)
    return outputs.save_csv(FEATURES_OUTPUT, features_df)


def compute_feature_medians(features_df: DataFrame) -> DataFrame:
    """Return the meter count and the exact median of each comparison feature, grouped by fraud label."""
    counts_df = features_df.groupBy("is_fraud").agg(F.count("*").alias("n_meters"))
    return counts_df.join(
        column_medians(features_df, _COMPARISON_FEATURES, ["is_fraud"]), "is_fraud"
    )


def _compute_partial_aggregates(daily_df: DataFrame, window_size: int) -> DataFrame:
    """Compute partial ``sums`` per meter: one row per boundary month and one for all other months combined.

    A boundary month (``is_cut``) is only partly covered by an edge window. Each window's sums include only fully
    covered months; its ``*_rest`` field is the number of rows it still needs from the boundary month.
    """
    kwh, n_rows = col("kwh"), col("n_rows")
    square = col("value") * col("value")
    by_month = daily_df.withColumn("value", to_hundredths(kwh)).groupBy(
        "meter_id", "month"
    )
    monthly_df = by_month.agg(
        F.count("*").alias("n_rows"),
        F.sum(kwh).alias("total"),
        F.count(kwh).alias("n_days"),
        count_if(kwh == 0).alias("n_zero"),
        F.sum(shiftright(square, _LOW_BITS)).alias("squares_high"),
        F.sum(square.bitwiseAND((1 << _LOW_BITS) - 1)).alias("squares_low"),
    )
    running_rows, total_rows = _running_and_total(F.sum(n_rows), ["meter_id"], "month")
    rows_needed = {
        "early": window_size - (running_rows - n_rows),
        "late": window_size - (total_rows - running_rows),
    }
    remainders = {
        edge: when(col(edge).between(1, n_rows - 1), col(edge))
        for edge in _EDGE_WINDOWS
    }
    full_month_exprs = {
        f"{edge}_{name}": when(col(edge) >= n_rows, col(name))
        for edge in _EDGE_WINDOWS
        for name in _SUM_COLUMNS[:2]
    }
    sums = struct(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *(F.sum(expr).alias(name) for name, expr in full_month_exprs.items()),
        *(F.max(remainders[edge]).alias(f"{edge}_rest") for edge in _EDGE_WINDOWS),
    )
    flagged_df = monthly_df.withColumns(rows_needed).withColumn(
        "is_cut", coalesce(*remainders.values()).isNotNull()
    )
    boundary_month = when(col("is_cut"), col("month")).alias("month")
    return flagged_df.groupBy("meter_id", "is_cut", boundary_month).agg(
        sums.alias("sums")
    )


def _running_and_total(
    agg_expr: Column, partition_cols: list[str], order_col: str
) -> tuple[Column, Column]:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return agg_expr.over(running_window), agg_expr.over(full_window)


def _sample_stddev(
    total: Column, count: Column, squares_high: Column, squares_low: Column
) -> Column:
    """Return the sample standard deviation in kWh, or null for fewer than two values.

    The subtraction uses exact decimal arithmetic to avoid catastrophic cancellation.
    """
    decimal_type = "decimal(38,0)"
    sum_squares = squares_high.cast(decimal_type) * (1 << _LOW_BITS) + squares_low
    total_hundredths = to_hundredths(total).cast(decimal_type)
    variance_numerator = (
        sum_squares * count - total_hundredths * total_hundredths
    ).cast("double")
    return (
        sqrt(try_divide(variance_numerator, count.cast("double") * (count - 1))) / 100
    )
