"""Shared fixtures: the Spark session and the source data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hoopmart.session import build_session
from hoopmart.sources.store import Store
from tests.support.league import League
from tests.support.messy import write_messy_export
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "hoopmart tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample exports")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest sample export."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """A sample export with enough games and players to train models on."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small export with many nulls, ties, duplicates and orphaned foreign keys."""
    return write_messy_export(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export in which every table is empty."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loaded_league(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> League:
    """The hand-written league after its initial load. Tests that write must use `league`."""
    return League.load(spark, tmp_path_factory.mktemp("league"))


@pytest.fixture
def league(loaded_league: League, tmp_path: Path) -> League:
    """A writable per-test copy of the loaded league."""
    return loaded_league.copy(tmp_path / "league")
