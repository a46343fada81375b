"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lines_of(spark):
    """Basket text lines as a one-column table."""
    def make(texts):
        return spark.createDataFrame([(t,) for t in texts], "value string")
    return make


@pytest.fixture
def baskets_of(spark):
    """Baskets given as lists of item ids, with a receipt key."""
    def make(rows, item_type="bigint"):
        return spark.createDataFrame(list(enumerate(rows)),
                                     f"receipt_id bigint, items array<{item_type}>")
    return make
