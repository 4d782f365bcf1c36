from __future__ import annotations

import pytest

from pricetide.session import build_session
from pricetide.storage.workspace import clean_up
from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset

# Test inputs are tiny, so fast job startup matters more than JIT optimization or detailed tracebacks.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a non-UTC time zone to expose any dependence on the session time zone."""
    session = build_session(
        "local[4]",
        {
            **FAST_STARTUP_CONFIG,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    clean_up(session)
    session.stop()


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
