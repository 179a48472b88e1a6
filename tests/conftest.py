"""Shared fixtures: one local SparkSession, the test-table folder, scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from barlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlake-tests-")
    session = build_session("local[*]", app_name="barlake-tests", shuffle_partitions=8,
                            checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="barlake-case-")
