"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
sets (and the small `odd` set with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from handover.session import build_session


def data_dir() -> str:
    try:
        return os.environ["TEST_DATA_DIR"]
    except KeyError:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1") from None


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        app="handover-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="handover-ckpt-", dir="/tmp"),
        extra={"spark.driver.memory": "6g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="handover-test-", dir="/tmp")
