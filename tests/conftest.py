"""Shared fixtures: the Spark session and the sample and edge-case input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from almoner.sources.tables import create_scratch_database
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


def pytest_make_parametrize_id(argname):
    return "sql" if argname == "statement" else None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Results must not depend on the time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/Detroit")
        # Many tests run the same plans, so cache the generated code to compile it only once.
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Call-site tracking and the optimizing JIT compiler only slow down jobs this small.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def as_if_large(spark):
    """Make Spark plan small inputs like large ones: many splits and no broadcast joins."""
    settings = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables as they are, and the edge-case tables with large-input settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)
