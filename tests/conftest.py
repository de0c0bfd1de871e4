import os
from pathlib import Path

import pytest

from filinglake.session import build_session, session_settings
from filinglake.sizing import SMALL_INPUT_SETTING
from filinglake.sources.warehouse import Warehouse
from tests.builders import write_dataset
from tests.hostile_data import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.local.dir": str(base_dir / "executors"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to a dataset with enough companies to evaluate an ML model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and small-input optimizations, and use a non-UTC time zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SMALL_INPUT_SETTING: "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["given", "hostile"])
def dataset(request) -> str:
    """Run on sample data with default settings, then adversarial data with large-input settings."""
    if request.param == "hostile":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
