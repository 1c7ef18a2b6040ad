import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkrank.plans.partitioning import overridden
from linkrank.plans.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from linkrank.session import build_session

pytest.register_assert_rewrite("tests.support")

# Make small test inputs exercise the code paths used on a cluster for hot keys and lookups too large to broadcast.
SKEW_NO_BROADCAST_CONF = {HOT_KEY_ROWS_SETTING: "2", BROADCAST_BYTES_SETTING: "0"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("linkrank tests", conf)


def get_sample_data_dir(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def salted(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, SKEW_NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=[{}, SKEW_NO_BROADCAST_CONF], ids=["plain", "salted"])
def either_plan(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with overridden(spark, request.param):
        yield
