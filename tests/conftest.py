"""Fixtures: a local Spark session, test datasets, and an embedded database that opens no port."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakeload.session import build_session
from lakeload.sources.database import Database
from lakeload.workspace import unique_name
from tests.sample_tables import make_edge_case_tables, make_null_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lakeload-tests",
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def nulls_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("nulls"), **make_null_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward", "nulls", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the four dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark) -> Database:
    return Database(spark, f"jdbc:derby:memory:{unique_name('test')};create=true")
