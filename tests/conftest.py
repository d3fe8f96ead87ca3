import os
from pathlib import Path

import pytest

from tabkiln.runtime import get_session
from tests.odd_tables import write_edge_case_tables
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR instead of the small ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given(spark, pytestconfig):
    """Return a factory that loads the tables for a scale factor, unless overridden by `--tables`."""
    tables_override = pytestconfig.getoption("--tables", None)
    return lambda scale: Tables(
        spark, Path(os.environ["TEST_DATA_DIR"], tables_override or scale)
    )


@pytest.fixture(scope="session")
def small(given):
    return given("sf0.001")


@pytest.fixture(scope="session")
def large(given):
    """Return tables large enough for accuracy assertions."""
    return given("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, small, pytestconfig, tmp_path_factory):
    """Return the small tables with empty and constant columns, hot keys, many duplicates and edge-case strings."""
    if pytestconfig.getoption("--tables", None):
        return small
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small.folder, output_dir)
    return Tables(spark, output_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every lookup as too large to broadcast."""
    conf_keys = ["spark.tabkiln.broadcastBytes", "spark.sql.autoBroadcastJoinThreshold"]
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that groups are split across tasks even in a small shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
