import os
import time
from pathlib import Path

import pytest

from ascentry.session import build_session
from tests.awkward import build_edge_case_tables
from tests.installation import PipelineHarness
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with session and process time zones at fractional-hour UTC offsets."""
    os.environ["TZ"] = "Asia/Kathmandu"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)
