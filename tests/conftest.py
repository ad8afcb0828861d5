"""Fixtures for the shared Spark session and the sample data directories under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from classmill.queries import inputs_sql
from tests.awkward_tables import SCHEMAS, generate_edge_case_tables, write_tables
from tests.brute_force import Examples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to check that it never shifts wall-clock timestamps.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("classmill-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def connections(data_dir) -> Examples:
    return Examples.load(data_dir, inputs_sql.FINITE_CONNECTIONS, "connection_id")


@pytest.fixture(scope="session")
def connection_lines(data_dir) -> Examples:
    return Examples.load(data_dir, inputs_sql.CONNECTION_LINE_EXAMPLES, "line_id")


@pytest.fixture(scope="session")
def severity_lines(data_dir) -> Examples:
    return Examples.load(data_dir, inputs_sql.SEVERITY_EXAMPLES, "line_id")
