"""Shared fixtures: one local Spark session, a scratch layer store, the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from downside.session import STORE_CONF, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="downside-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(STORE_CONF, tempfile.mkdtemp(prefix="downside-test-store-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def fresh_store(spark):
    """Point the layer store at a new folder for one test."""
    old = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, tempfile.mkdtemp(prefix="downside-test-store-"))
    yield
    spark.conf.set(STORE_CONF, old)
