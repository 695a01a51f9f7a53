"""Daily refresh pipeline that rebuilds all five outputs from the store in one Spark session."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from meterworks.forecast.evaluation import FORECAST_OUTPUT, export_forecast
from meterworks.forecast.features import (
    TRAIN_TEST_CUTOFF,
    build_demand_series,
    build_forecast_features,
)
from meterworks.fraud.features import FEATURES_OUTPUT, export_features
from meterworks.fraud.forest import forest_scores
from meterworks.fraud.suspects import SUSPECTS_OUTPUT, export_suspects
from meterworks.fraud.training import folded_inputs
from meterworks.plans.publishing import CARD_OUTPUT, publish_models
from meterworks.reports.analytic import ANALYTIC, build_analytic
from meterworks.runtime import create_small_dataframe
from meterworks.sources.outputs import Outputs
from meterworks.sources.registry import DEFAULT_VERSION
from meterworks.sources.store import Store

log = logging.getLogger(__name__)

LOG_OUTPUT = "refresh.log"


def daily_refresh(
    store: Store,
    fraud_cases: DataFrame,
    outputs: Outputs,
    version: str = DEFAULT_VERSION,
    cutoff: date = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Rebuild the analytic table, fraud features, suspects, forecast and published models.

    Each stage consumes upstream outputs and overwrites its own. The first failure is logged and aborts
    the run; a rerun rebuilds everything. Returns a row count and control total for each output, both
    computed by reading the written data back.
    """
    run = _RefreshRun(outputs)
    with run.stage("build_analytic_table", ANALYTIC.name) as audit_output:
        analytic = build_analytic(store, outputs)
        audit_output(analytic, "kwh")
    with run.stage("fraud_features", FEATURES_OUTPUT) as audit_output:
        meter_features = export_features(store, fraud_cases, outputs)
        audit_output(meter_features, "n_days")
    with run.stage("fraud_suspects", SUSPECTS_OUTPUT) as audit_output:
        out_of_fold_scores = forest_scores(folded_inputs(meter_features))
        audit_output(
            export_suspects(meter_features, out_of_fold_scores, outputs), "rank_no"
        )
    with run.stage("demand_forecast", FORECAST_OUTPUT) as audit_output:
        forecast_features = build_forecast_features(build_demand_series(analytic))
        audit_output(
            export_forecast(forecast_features, outputs, cutoff), "forecast_mwh"
        )
    with run.stage("publish_models", CARD_OUTPUT) as audit_output:
        audit_output(
            publish_models(
                meter_features,
                forecast_features,
                outputs,
                version,
                cutoff,
                out_of_fold_scores,
            ),
            "n_train",
        )
    return create_small_dataframe(
        store.spark,
        run.controls,
        "stage_no int, job_name string, n_rows bigint, control_total double",
    )


class _RefreshRun:
    """Track the log and control totals of one refresh, overwriting the previous run's log."""

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.controls: list[tuple[int, str, int, float]] = []
        self._lines: list[str] = []
        self._note("Refresh started")

    @contextmanager
    def stage(
        self, job_name: str, output_name: str
    ) -> Iterator[Callable[[DataFrame, str], None]]:
        """Time a stage and log its outcome. Yields a callback that checks the output exists and records its totals."""
        stage_no = len(self.controls) + 1
        start_time = time.monotonic()

        def audit_output(output_df: DataFrame, control_col: str) -> None:
            if not self.outputs.files.exists(self.outputs.path(output_name)):
                raise FileNotFoundError(
                    f"{job_name} did not write {self.outputs.path(output_name)}"
                )
            n_rows, control_total = output_df.agg(
                count("*"), zeroifnull(F.sum(control_col)).cast("double")
            ).first()
            self.controls.append((stage_no, job_name, n_rows, control_total))

        try:
            yield audit_output
        except Exception as error:
            self._note(
                f"Stage {stage_no} {job_name} failed after {time.monotonic() - start_time:.1f} s: {error}"
            )
            raise
        self._note(
            f"Stage {stage_no} {job_name} succeeded in {time.monotonic() - start_time:.1f} s"
        )

    def _note(self, message: str) -> None:
        log.info(message)
        self._lines.append(
            f"{datetime.now(UTC).isoformat(timespec='seconds')} {message}\n"
        )
        self.outputs.files.write_text(
            self.outputs.path(LOG_OUTPUT), "".join(self._lines)
        )
