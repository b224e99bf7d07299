"""Shared Spark session and trace fixtures."""

import os
from pathlib import Path

import pytest

from tests.support.messy import write_empty_trace, write_messy_trace
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, session_settings
from tracemill.session import get_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, on which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic_trace(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_trace(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_trace(tmp_path_factory) -> str:
    return write_messy_trace(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_trace(tmp_path_factory) -> str:
    return write_empty_trace(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Disable broadcast joins and lower the hot key threshold to a few rows to simulate behaviour at scale."""
    with session_settings(spark, FORCE_SKEW_SPLIT_CONF):
        yield
