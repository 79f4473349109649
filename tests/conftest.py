import os
from pathlib import Path

import pytest

from ordersieve.operators.components import SINGLE_TASK_MAX_EDGES_SETTING
from ordersieve.operators.skew import BROADCAST_LIMIT_SETTING
from ordersieve.session import build_session, settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_data_dir

# Settings that force small test inputs through the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    SINGLE_TASK_MAX_EDGES_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ordersieve-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_paths(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(
    params=[{}, LARGE_DATA_SETTINGS], ids=["small-data-paths", "large-data-paths"]
)
def both_paths(spark, request):
    with settings(spark, request.param):
        yield
