"""End-to-end daily workflows over a directory containing the store, a delivery and the recorded fraud cases.

Loads write to a scratch copy of the store, and output files go to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.forecast.features import build_demand_series, build_forecast_features
from meterworks.forecast.models import fit_linear
from meterworks.fraud.features import build_labelled_features, build_meter_features
from meterworks.functions.calendar import month_start
from meterworks.functions.energy import total_kwh
from meterworks.operators.joins import flag_members
from meterworks.plans import refresh
from meterworks.reports.analytic import (
    analytic_view,
    build_analytic,
    read_analytic_table,
)
from meterworks.runtime import checkpoint, run_concurrently
from meterworks.schemas import CUSTOMERS, FRAUD_CASES, METERS, READINGS, WEATHER, Table
from meterworks.sources.inputs import read_delivery, read_input
from meterworks.sources.outputs import Outputs
from meterworks.sources.registry import DEFAULT_VERSION
from meterworks.sources.store import Store, create_scratch_copy


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five outputs and return their row counts and control totals."""
    fraud_cases = read_input(spark, data_dir, FRAUD_CASES)
    return refresh.daily_refresh(
        Store(spark, data_dir), fraud_cases, Outputs.scratch(spark)
    )
