import os

import pytest

from meterworks.forecast.queries import forecast_features
from meterworks.fraud.features import build_labelled_features
from meterworks.schemas import FRAUD_CASES
from meterworks.session import build_local_session
from meterworks.sources.inputs import read_input
from meterworks.sources.outputs import Outputs
from meterworks.sources.store import Store
from tests.helpers import write_tables
from tests.odd_rows import generate_edge_case_rows


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        cores=8,
        memory="4g",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Jobs on tiny datasets finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Path to the provided dataset with 20 meters."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to the provided dataset with 200 meters, enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the provided dataset with 2,000 meters, enough for model evaluation."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def meter_features(spark, medium_dir):
    return build_labelled_features(
        Store(spark, medium_dir), read_input(spark, medium_dir, FRAUD_CASES)
    )


@pytest.fixture(scope="session")
def forecast_days(spark, medium_dir):
    return forecast_features(spark, medium_dir)


@pytest.fixture
def store(spark, tmp_path):
    """An empty store at a path that requires URI escaping."""
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))
