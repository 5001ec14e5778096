"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import create_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to check that results are time zone independent.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, object], None]:
    """Override a Spark config value for the duration of the test."""

    def override_conf(key: str, value: object) -> None:
        previous_value = spark.conf.get(key, None)
        request.addfinalizer(
            lambda: (
                spark.conf.set(key, previous_value)
                if previous_value
                else spark.conf.unset(key)
            )
        )
        spark.conf.set(key, str(value))

    return override_conf


@pytest.fixture
def uncoalesced(set_conf: Callable[[str, object], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins to mimic a large table's plan."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = dict.fromkeys(odd_tables.generate_tables(seed=1), ())
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
