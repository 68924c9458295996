"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


# Collected timestamps are converted in the Python process zone; keep it UTC
# like the session so that values compare as written.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]")
    if "spark.checkpoint.dir" not in os.environ.get("PYSPARK_SUBMIT_ARGS", ""):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="deskline-test-"))
    session = (builder
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str | None:
    """The folder of odd rows (nulls, repeated rows and keys), when present
    next to the scale folders or inside the test-data folder."""
    root = data_root().rstrip("/")
    for candidate in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def any_dir(request) -> str:
    if request.param == "odd":
        folder = odd_dir()
        if folder is None:
            pytest.skip("no folder of odd rows")
        return folder
    return os.path.join(data_root(), request.param)
