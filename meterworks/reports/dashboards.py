"""Metrics for the three dashboards, exported for a charting tool.

Each dashboard is a table of ``panel``, ``label`` and an unrounded ``figure``. Rows in the ``kpi`` panel
also have a formatted ``display`` string with the unit. Each large input is aggregated once into a small
table, from which all its panels are derived.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_format,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from meterworks.domain import ELECTRIC_HEATING, INDUSTRIAL
from meterworks.functions.calendar import month_label, month_start
from meterworks.functions.display import format_quantity
from meterworks.functions.energy import to_gwh
from meterworks.functions.stats import safe_divide
from meterworks.operators.joins import union_all
from meterworks.reports import consumption, hourly
from meterworks.runtime import checkpoint, run_concurrently
from meterworks.schemas import (
    COMPLAINTS,
    FRAUD_CASES,
    HOURLY_READINGS,
    INCIDENTS,
    Table,
)
from meterworks.sources.outputs import Outputs

# Years of history, used to annualise totals.
YEARS = 2
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)
MAX_DISSATISFIED_RATING = 2


class AnalyticSummary(NamedTuple):
    """Analytic table aggregates used by the dashboards: daily totals, and meters with their usage type."""

    totals: DataFrame
    meters: DataFrame


def summarise_analytic_table(analytic: DataFrame, *dimensions: str) -> AnalyticSummary:
    """Aggregate the analytic table in one pass into daily totals by ``dimensions`` and per-meter totals."""
    return AnalyticSummary(
        *consumption.aggregate_daily_and_grouped_totals(
            analytic, dimensions, ["meter_id", "usage_type"]
        )
    )


def operations(
    analytic: DataFrame,
    hourly_readings: DataFrame,
    incidents: DataFrame,
    outputs: Outputs,
    years: int = YEARS,
    summary: AnalyticSummary | None = None,
) -> DataFrame:
    """Write the operations dashboard: seasonality, incident types, peak hour, winter uplift and thermal sensitivity.

    The hourly load curve and daily demand against degree days are written as separate tables.
    ``summary`` must be grouped by heating type and is computed if not provided.
    """
    (totals, meters), incident_counts = run_concurrently(
        outputs.spark,
        lambda: summary or summarise_analytic_table(analytic, "heating_type"),
        partial(checkpoint, incidents.groupBy("incident_type").count()),
    )
    load_curve, _ = run_concurrently(
        outputs.spark,
        partial(
            outputs.save_parquet,
            "dashboards/load_curve",
            hourly.load_curve(hourly_readings, meters),
        ),
        partial(
            outputs.save_parquet,
            "dashboards/demand_vs_hdd",
            consumption.compute_daily_demand(totals),
        ),
    )

    def mean_kwh_for_months(month_numbers: tuple[int, ...]) -> Column:
        return avg(when(col("month_no").isin(*month_numbers), col("mean_kwh")))

    monthly_consumption = _compute_consumption_for_all_months(totals)
    uplift_pct = 100 * (
        try_divide(
            mean_kwh_for_months(WINTER_MONTHS), mean_kwh_for_months(SUMMER_MONTHS)
        )
        - 1
    )
    electric_correlation = consumption.compute_heating_correlation(totals).filter(
        col("heating_type") == ELECTRIC_HEATING
    )
    return _write_dashboard(
        outputs,
        "operations",
        _build_panel(
            "seasonality", monthly_consumption, month_label("month_no"), "mean_kwh"
        ),
        _build_panel("incident_types", incident_counts, "incident_type", "count"),
        _compute_kpis(
            hourly.peak_hour(load_curve),
            _kpi_expr("peak_hour", F.max("peak_hour"), " h"),
        ),
        _compute_kpis(
            monthly_consumption,
            _kpi_expr("winter_uplift_pct", uplift_pct, "%", signed=True),
        ),
        _compute_kpis(
            electric_correlation,
            _kpi_expr(
                "electric_correlation",
                F.max("correlation"),
                " (Pearson r)",
                decimals=2,
                signed=True,
            ),
        ),
        _compute_kpis(
            incident_counts,
            _kpi_expr(
                "incidents_per_year", floor(_row_count() / years), " incidents/year"
            ),
        ),
    )


def finance(
    analytic: DataFrame,
    fraud_cases: DataFrame,
    outputs: Outputs,
    years: int = YEARS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Write the finance dashboard: annual energy by usage type and zone, monthly volume, industrial share and fraud.

    ``totals`` holds the daily totals by usage type and is computed if not provided.
    """
    totals, fraud_counts = run_concurrently(
        outputs.spark,
        lambda: totals
        or checkpoint(consumption.aggregate_daily_totals(analytic, "usage_type")),
        partial(checkpoint, fraud_cases.groupBy("fraud_type").count()),
    )
    annual_gwh = to_gwh(zeroifnull(F.sum("kwh"))) / years
    industrial_kwh = F.sum(
        when(col("usage_type") == INDUSTRIAL, col("kwh")).otherwise(0)
    )
    return _write_dashboard(
        outputs,
        "finance",
        _build_panel(
            "usage_gwh",
            totals.groupBy("usage_type").agg(annual_gwh.alias("gwh")),
            "usage_type",
            "gwh",
        ),
        _build_panel(
            "zone_gwh",
            totals.groupBy("zone_name").agg(annual_gwh.alias("gwh")),
            "zone_name",
            "gwh",
        ),
        _build_panel(
            "monthly_mwh",
            _compute_consumption_for_all_months(totals),
            month_label("month_no"),
            "mwh",
        ),
        _build_panel("fraud_types", fraud_counts, "fraud_type", "count"),
        _compute_kpis(
            totals,
            _kpi_expr("annual_gwh", annual_gwh, " GWh/year", decimals=1),
            _kpi_expr(
                "industrial_pct", 100 * safe_divide(industrial_kwh, F.sum("kwh")), "%"
            ),
        ),
        _compute_kpis(fraud_counts, _kpi_expr("fraud_cases", _row_count(), " cases")),
    )


def customer_relations(complaints: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the customer relations dashboard: complaints and satisfaction by month, channel and rating.

    Unrated complaints count in the denominator of the dissatisfied percentage but are excluded from mean ratings.
    """
    month = date_format(month_start("filed_on"), "yyyy-MM").alias("month")
    complaint_counts = checkpoint(
        complaints.groupBy(month, "channel", "rating").count()
    )
    n_complaints = col("count")
    rating = col("rating")
    mean_rating = try_divide(
        F.sum(n_complaints * rating), F.sum(when(rating.isNotNull(), n_complaints))
    )
    n_dissatisfied = F.sum(
        when(rating <= MAX_DISSATISFIED_RATING, n_complaints).otherwise(0)
    )

    def aggregate_by(group_col: str) -> DataFrame:
        grouped_counts = complaint_counts.dropna(subset=group_col).groupBy(group_col)
        return grouped_counts.agg(
            F.sum(n_complaints).alias("count"), mean_rating.alias("mean_rating")
        )

    top_channel = (
        aggregate_by("channel").orderBy(n_complaints.desc(), "channel").limit(1)
    )
    return _write_dashboard(
        outputs,
        "customer_relations",
        _build_panel("monthly_count", aggregate_by("month"), "month", "count"),
        _build_panel("monthly_rating", aggregate_by("month"), "month", "mean_rating"),
        _build_panel("channels", aggregate_by("channel"), "channel", "count"),
        _build_panel("ratings", aggregate_by("rating"), rating.cast("string"), "count"),
        _build_panel(
            "top_channel",
            top_channel,
            "channel",
            "count",
            format_quantity(n_complaints, " complaints"),
        ),
        _compute_kpis(
            complaint_counts,
            _kpi_expr("complaints", _row_count(), " complaints"),
            _kpi_expr("mean_rating", mean_rating, "/5", decimals=1),
            _kpi_expr(
                "dissatisfied_pct",
                try_divide(100 * n_dissatisfied, F.sum(n_complaints)),
                "%",
            ),
        ),
    )


def publish_dashboards(
    analytic: DataFrame,
    auxiliary_inputs: Mapping[Table, DataFrame],
    outputs: Outputs,
    years: int = YEARS,
) -> DataFrame:
    """Write all three dashboards and return their KPIs with display strings."""
    summary = summarise_analytic_table(analytic, "heating_type", "usage_type")
    operations_inputs = auxiliary_inputs[HOURLY_READINGS], auxiliary_inputs[INCIDENTS]
    builders = {
        "operations": partial(
            operations, analytic, *operations_inputs, outputs, years, summary
        ),
        "finance": partial(
            finance,
            analytic,
            auxiliary_inputs[FRAUD_CASES],
            outputs,
            years,
            summary.totals,
        ),
        "customer_relations": partial(
            customer_relations, auxiliary_inputs[COMPLAINTS], outputs
        ),
    }
    return union_all(
        dashboard_df.dropna(subset="display").select(lit(name).alias("dashboard"), "*")
        for name, dashboard_df in zip(
            builders, run_concurrently(outputs.spark, *builders.values()), strict=True
        )
    )


def _compute_consumption_for_all_months(totals: DataFrame) -> DataFrame:
    """Return consumption for all 12 months, with nulls rather than zeros for months without readings."""
    all_months = totals.sparkSession.range(1, 13, numPartitions=1).toDF("month_no")
    return all_months.join(
        consumption.compute_monthly_consumption(totals), "month_no", "left"
    )


def _row_count() -> Column:
    return zeroifnull(F.sum("count"))


def _build_panel(
    name: str,
    df: DataFrame,
    label_col: Column | str,
    value_col: str,
    display_col: Column | None = None,
) -> DataFrame:
    """Project ``df`` to the dashboard schema, dropping rows with a null label."""
    panel_df = df.select(
        lit(name),
        label_col,
        col(value_col).cast("double"),
        lit(display_col).cast("string"),
    )
    return panel_df.toDF("panel", "label", "figure", "display").dropna(subset="label")


def _kpi_expr(
    label: str, agg_expr: Column, unit: str, decimals: int = 0, signed: bool = False
) -> Column:
    value = agg_expr.cast("double")
    display_text = format_quantity(value, unit, decimals, signed)
    return struct(
        lit(label).alias("label"), value.alias("figure"), display_text.alias("display")
    )


def _compute_kpis(df: DataFrame, *kpi_exprs: Column) -> DataFrame:
    """Evaluate KPIs over the whole DataFrame, returning one row per KPI even if the input is empty."""
    return df.agg(array(*kpi_exprs).alias("kpis")).select(
        lit("kpi").alias("panel"), inline("kpis")
    )


def _write_dashboard(outputs: Outputs, name: str, *panels: DataFrame) -> DataFrame:
    return outputs.save_parquet(
        f"dashboards/{name}", union_all(panels).hint("rebalance")
    )
