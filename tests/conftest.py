import os

import pytest
from pyspark.sql import SparkSession

from starmart.catalog import QUERIES
from starmart.session import build_session
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.rows import values, write_tables

TEST_SETTINGS = {
    "spark.master": "local[2]",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="compare all queries with their SQL on this folder of TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    catalog_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    return build_session("starmart-tests", {**TEST_SETTINGS, **catalog_settings})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins, as if every table were large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns, sorted."""

    def run_query(name: str, columns: str, **tables: list[dict]) -> list:
        return values(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )

    return run_query


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_tables(samples) -> str:
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
