"""Shared fixtures for the SparkSession and test datasets."""

import os
from pathlib import Path

import pytest

from cubeloom import settings
from cubeloom.session import start_session
from tests import awkward_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the medium sample dataset (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest sample dataset (scale factor 0.001)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Path to a small dataset with nulls, ties, boundary values, skewed keys and unusual text."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower size thresholds so that small inputs use the query plans meant for large ones."""
    configure(
        {
            settings.BROADCAST_BYTES: "-1",
            settings.WINDOW_ROWS: "16",
            settings.SMALL_TABLE_BYTES: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
