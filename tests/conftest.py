"""Shared fixtures for the Spark session and sample seasons."""

import os

import pytest

from hooptrace import settings
from tests.messy_season import generate_messy_tables, write_season
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        settings.session_builder("hooptrace-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def seasons():
    """Return the folder containing the sample seasons, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_season(tmp_path_factory):
    return write_season(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def tiny_tasks(spark):
    """Lower the skew threshold and block length so small inputs split like large or skewed games."""
    with session_settings(
        spark, {settings.SKEW_THRESHOLD_ROWS.key: 20, settings.BLOCK_LENGTH.key: 7}
    ):
        yield
