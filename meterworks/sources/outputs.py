"""Output directory for job results, read by users and downstream jobs."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterworks.runtime import create_scratch_dir
from meterworks.sources.csv_files import read_csv, write_csv
from meterworks.sources.files import FileSystem

log = logging.getLogger(__name__)


class Outputs:
    """Named job outputs under ``root``. Saving overwrites only the output with the same name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Outputs":
        """Create a temporary output directory that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "outputs"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return a DataFrame backed by the written files."""
        write_csv(df, self.path(name), "overwrite")
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return read_csv(
            self.spark, self.path(name), schema, multiline=True, keep_empty_text=True
        )

    def report(self, name: str, metrics: dict[str, Any] | DataFrame) -> None:
        """Log a job's summary metrics (a few rows at most) and save them to ``reports/<name>.json``."""
        content = (
            [row.asDict() for row in metrics.collect()]
            if isinstance(metrics, DataFrame)
            else metrics
        )
        log.info("%s: %s", name, json.dumps(content, default=str))
        self.files.write_text(
            self.path(f"reports/{name}.json"),
            json.dumps(content, indent=2, default=str),
        )
