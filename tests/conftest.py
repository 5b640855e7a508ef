"""Shared fixtures: one local Spark session for the whole test run, and the
folder of sample tables named by the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # Tests set their own checkpoint folder only because a local session has
    # none; jobs read it from the session.
    ckpt = tempfile.mkdtemp(prefix="roverlake-test-ckpt-")
    session = (SparkSession.builder.master("local[4]").appName("roverlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sample table folders")
    return root


@pytest.fixture()
def out_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="roverlake-test-out-")
