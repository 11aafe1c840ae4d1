"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyframe.session import ROWS_PER_TASK_SETTING, build_session
from tests.awkward_books import write_edge_case_books
from tests.helpers import write_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session that retries a failed task once and rejects implicit cross joins.

    The session time zone is far from UTC to expose any logic that depends on it.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the hot key threshold and disable auto-broadcast so that small inputs exercise large-scale code paths."""
    settings = {
        ROWS_PER_TASK_SETTING: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["plain", "split"])
def either_path(request) -> None:
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


def get_dataset_dir(scale: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_root, scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_books(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_books(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample dataset, then the edge case dataset with every repeated key treated as a hot key."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
