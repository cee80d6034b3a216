"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tallyboard.session import build_session
from tests.support.tables import LARGE_INPUT_SETTINGS, make_frame

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def order_lines(spark):
    """Return a factory that builds a DataFrame of order lines from records."""
    return lambda records: make_frame(spark, "order_lines", records)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling broadcast joins and partition coalescing."""
    configure(LARGE_INPUT_SETTINGS)
