"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import SparkSession

from kilocast.preparation import History, Preparation
from kilocast.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(odd_tables.build(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: table.slice(0, 0) for name, table in odd_tables.build().items()}
    return odd_tables.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def remembering_readers() -> dict[type, Callable]:
    return {cls: cache(cls.read) for cls in (History, Preparation)}


@pytest.fixture
def shared_preparation(
    monkeypatch: pytest.MonkeyPatch, remembering_readers: dict[type, Callable]
) -> None:
    """Patch in cached readers so each data directory is prepared once per session instead of once per analysis."""
    for cls, cached_read in remembering_readers.items():
        monkeypatch.setattr(cls, "read", cached_read)
