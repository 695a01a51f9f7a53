"""Native streaming aggregations. Their state grows with the date range, not the number of meters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.calendar import month_start
from meterworks.functions.energy import total_kwh
from meterworks.reports.analytic import ZONE_DAY_KEY, with_weather
from meterworks.reports.dashboards import MAX_DISSATISFIED_RATING
from meterworks.streaming.sinks import StreamingResultTable

ZONE_DAILY_DEMAND_SCHEMA = (
    "zone_name string, read_on date, n_readings bigint, total_kwh decimal(18,2), peak_kwh decimal(8,2), "
    "hdd decimal(4,1)"
)
COMPLAINT_KPIS_SCHEMA = "month_start date, channel string, n_complaints bigint, mean_rating double, dissatisfied_pct double"


def zone_daily_demand(
    readings: DataFrame,
    weather: DataFrame,
    result: StreamingResultTable,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the count, total and peak of non-null kWh readings per zone and day, joined with degree days."""
    demand_df = (
        readings.dropna(subset=["kwh", "zone_name"])
        .groupBy(*ZONE_DAY_KEY)
        .agg(
            count("*").alias("n_readings"),
            total_kwh().alias("total_kwh"),
            F.max("kwh").alias("peak_kwh"),
        )
    )
    return result.mirror(with_weather(demand_df, weather, "left"), every)


def complaint_kpis(
    complaints: DataFrame, result: StreamingResultTable, every: str | None = None
) -> StreamingQuery:
    """Stream the count, mean rating and dissatisfied percentage of all complaints per month and channel."""
    n_dissatisfied = count_if(col("rating") <= MAX_DISSATISFIED_RATING)
    kpis_df = (
        complaints.dropna(subset="filed_on")
        .groupBy(month_start("filed_on").alias("month_start"), "channel")
        .agg(
            count("*").alias("n_complaints"),
            avg("rating").alias("mean_rating"),
            (100 * n_dissatisfied / count("*")).alias("dissatisfied_pct"),
        )
    )
    return result.mirror(kpis_df, every)
