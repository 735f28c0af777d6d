"""Shared fixtures: the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowsieve.session import build_session, settings
from tests.support import DATA_DIR_FIXTURES, LOW_THRESHOLD_CONF
from tests.support.odd_tables import write_tables

JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -Xms2g -Xmn1g -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create the shared session in a non-UTC time zone, since results must not depend on the zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Apply `LOW_THRESHOLD_CONF` so that small inputs exercise the large-data code paths."""
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with the default thresholds and again with very low ones."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: a realistic delivery and archive of a few thousand flows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case values, skewed so that a third of the rows share one key."""
    return write_tables(tmp_path_factory.mktemp("odd"), n_rows=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the data directories. Edge-case tables use the large-data code paths."""
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
