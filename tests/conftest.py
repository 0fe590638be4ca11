"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from quakehouse.operators.skew import ROWS_PER_TASK_SETTING
from quakehouse.session import build_session, session_settings
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unusual time zone to expose any dependence on that setting."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Force tiny tasks so that groups are split and joins are salted as they would be at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_TASK_SETTING: "5",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(
        tmp_path_factory.mktemp("extreme"), awkward.generate_extreme_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})
