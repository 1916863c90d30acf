"""Shared Spark session and test-data locations.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dexlake.programs import Programs

# Program ids the test tables were generated with (not mainnet's).
TEST_PROGRAMS = Programs(
    curve="B1oiytdrpifQbrmUjeHHATN6Uye9JnRwM4726mjwdbM5",
    swap="m43zoj8eBaqPZQMbHUbUbPNzWqDLLpgNW79PTgDhkBf",
    launchlab="GZTAYqPqUMzc8s3gT6ygw8vDmYZ4SG6QWGvjTYpvSpfA",
    token="935L7kQdf15J3yx36gDoCZcN5zQrXw8QfA3s2BB9U3Hr",
    token2022="xRuj9aEh8bVZmT1v479HUkcMhd1R6pSSDupuHmEWYrd",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dexlake-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("dexlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for k, v in TEST_PROGRAMS.as_conf().items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="dexlake-run-")
