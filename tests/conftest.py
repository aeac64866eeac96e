"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import os

import pytest

from tests.hostile_sources import write_empty_sources, write_adversarial_sources
from tiffin.session import build_session
from tiffin.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Provide a local Spark session that retries failed tasks, as a cluster does.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = []

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.append((key, spark.conf.get(key)))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_values):
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    return write_adversarial_sources(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_sources(tmp_path_factory.mktemp("empty"))
