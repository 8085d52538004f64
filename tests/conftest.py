"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marquee.session import build_session, using_settings
from marquee.settings import ROWS_PER_SALT, ROWS_PER_TASK
from tests.odd_tables import write_edge_case_tables

# Lower the thresholds so that even a few rows trigger the large-data plans.
LARGE_DATA_CONF = {
    ROWS_PER_TASK.key: "8",
    ROWS_PER_SALT.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Provide a local session in a time zone other than UTC or Seoul, to expose hidden time zone dependencies."""
    session = SparkSession.getActiveSession() or build_session(
        "marquee tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves across thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force a test to use the large-data plans."""
    with using_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-data and large-data plans."""
    if request.param == "large_plan":
        request.getfixturevalue("as_if_large")


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest sample tables."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the directory of sample tables large enough to evaluate estimates and models."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and malformed text, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
