"""Shared fixtures: one local Spark session and the folder of scale-factor tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from sokvik.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session("sokvik-tests", cores="*", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
