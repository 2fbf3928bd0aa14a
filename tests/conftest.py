"""Shared fixtures: one local Spark session and the sample-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sightline-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("sightline-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
