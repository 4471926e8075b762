from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordertide.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests.support.made_up import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--odd-seed", type=int, default=0, help="the seed of the made-up odd tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a DST time zone far from the local one; results must not depend on the session zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("ordertide-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def given_tables(request, data_dir) -> str:
    return f"{data_dir}/{request.config.getoption('scale', 'sf0.01')}"


@pytest.fixture(scope="session")
def odd_tables(request, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir, request.config.getoption("odd_seed", 0))
    return str(tables_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths on small inputs: staging, chunking, salting and no broadcast joins."""
    settings = {
        BROADCAST_BYTES.key: 0,
        HOT_KEY_ROWS.key: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["given", "odd"])
def tables(request) -> str:
    """Run on the provided tables with default settings, then on the edge-case tables with large-table settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")
