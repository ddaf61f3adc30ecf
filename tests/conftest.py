"""Shared fixtures: a local Spark session and the folder of test tables.

The tables live in the folder named by the ``TEST_DATA_DIR`` environment
variable, which holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and ``odd``, a
small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricemart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_root(request, data_dir) -> str:
    return str(data_dir / request.param)
