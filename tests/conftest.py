import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.session import build_session, session_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        # The tables are so small that the JVM's optimising JIT compiler costs more than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("starsift tests", settings)
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, so that small groups span several tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
