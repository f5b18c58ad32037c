import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starkiln.session import build_session
from tests import awkward
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended conversions of naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write source tables that are empty except for one dashboard view and one header-only CSV file."""
    rows_by_source = {source: [] for source in awkward.tables()}
    rows_by_source[awkward.LANDING_LINES] = [(1, "only_header.csv", awkward.HEADER)]
    rows_by_source[awkward.DASHBOARD_VIEWS] = [(1, "all", None, None, None, None)]
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), rows_by_source)
