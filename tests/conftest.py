"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from tabsmith.session import get_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    # Test tasks are too short to benefit from the JVM's optimizing JIT compiler.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = get_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def bank():
    """The provided dataset at a scale factor with over 10,000 usable payments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_bank():
    """The provided dataset at a scale factor with over 5,000 usable parties."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def small_bank():
    """The provided dataset at its smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory):
    """Small tables covering every edge case their schemas allow."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def extreme_bank(tmp_path_factory):
    """Small tables with high-cardinality categorical columns and extreme numeric values."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("extreme"), made_up_tables.make_extreme_rows()
    )


@pytest.fixture(scope="session")
def constant_bank(tmp_path_factory):
    """Tables in which every column is constant or missing."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("constant"), made_up_tables.make_constant_rows()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    """Empty tables."""
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["bank", "odd_bank", "constant_bank", "empty_bank"])
def any_bank(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["bank", "odd_bank"])
def varied_bank(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def count_scans(spark):
    """Return a function that counts the queries that have scanned a table during the test."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        num_executions = status_store.executionsCount()
        return (
            status_store.executionsList(num_executions - 1, 1).head().executionId()
            if num_executions
            else -1
        )

    def count_table_scans(table_name):
        executions = (
            status_store.execution(execution_id)
            for execution_id in range(first_execution_id, get_last_execution_id() + 1)
        )
        plans = [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]
        return sum(f"{table_name}.parquet" in plan for plan in plans)

    first_execution_id = get_last_execution_id() + 1
    return count_table_scans
