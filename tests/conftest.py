"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest

from quoteloom import build_session
from quoteloom.sources.database import Database
from tests.awkward import generate_edge_case_tables
from tests.samples import write_tables

# Startup overhead dominates the runtime on small inputs; these settings reduce it.
_FAST_STARTUP_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn1g"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a non-UTC time zone to expose time zone dependencies."""
    config = {
        **_FAST_STARTUP_CONFIG,
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[8]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return the directory with two months of stock and coin data for every pipeline stage."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with Database.embedded(spark) as db:
        yield db


@pytest.fixture
def settings(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that sets Spark config options for one test.

    Options are unset on teardown, so only use it for keys the session has not already set.
    """
    overrides = {}

    def set_config(config: Mapping[str, str]) -> None:
        overrides.update(config)
        for key, value in config.items():
            spark.conf.set(key, value)

    yield set_config
    for key in overrides:
        spark.conf.unset(key)
