"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from meterlake.operators.skew import GROUP_LIMIT_SETTING
from meterlake.session import build_session, unique_name
from meterlake.warehouse.catalog import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "meterlake-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(temp_dir / "default-warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dataset():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def realistic_dataset():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["realistic", "awkward", "empty"])
def dataset(request):
    """Parametrize over the realistic, edge-case (nulls, ties, duplicates) and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dataset")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), sandbox=unique_name("test"))


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{unique_name('test')};create=true"


@pytest.fixture
def tiny_groups(spark):
    """Treat groups of two or more rows as skewed; disable AQE coalescing to keep them split."""
    settings = {
        GROUP_LIMIT_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
