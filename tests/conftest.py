"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from gatewright import build_session
from gatewright.schema import API_REQUESTS
from tests.made_up import (
    Tables,
    generate_adversarial_dataset,
    make_small_dataset,
    write_data_dir,
)
from tests.support import plans_for_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared Spark session, with JVM and session time zones that observe DST to expose time zone bugs."""
    session = build_session(
        local_cores=min(os.cpu_count(), 8),
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Paris -XX:+UseParallelGC",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.liveUpdate.period": "0",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_plans(spark):
    with plans_for_large_data(spark):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plans(request):
    """Run a test once with small-data query plans and once with large-data plans."""
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Return a data directory containing an adversarial dataset with many edge cases."""
    return write_data_dir(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def service(tmp_path_factory):
    """Return a function that writes the small dataset to a new data directory, with optional table overrides."""

    def write_dataset(
        tables: Tables | None = None, requests: list[dict] | None = None
    ) -> str:
        tables = {
            **make_small_dataset(),
            API_REQUESTS: requests or [],
            **(tables or {}),
        }
        return write_data_dir(tmp_path_factory.mktemp("service"), tables)

    return write_dataset


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
