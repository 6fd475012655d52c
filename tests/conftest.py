"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from evenhand.session import build_session
from tests import samples

TEST_SETTINGS = {
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Tune the driver for many tiny queries, where planning and compilation dominate the runtime.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=4, settings=TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return samples.append_to_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_sided(spark, tmp_path_factory) -> str:
    return samples.append_to_tables(
        tmp_path_factory.mktemp("one_sided"), **samples.make_one_sided_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return samples.append_to_tables(
        tmp_path_factory.mktemp("empty"), **samples.make_empty_tables()
    )


@pytest.fixture
def data_dir(request) -> str:
    """Return the path of the dataset fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
