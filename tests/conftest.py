"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 lakes comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="meteolake-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("meteolake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.local.dir", os.path.join(scratch, "local"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd lake next to the test data")
    return odd


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="meteolake-run-")
