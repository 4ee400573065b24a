"""Shared fixtures for the Spark session and test data. Sample tables are read from TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from tests.support import write_tables
from tests.untidy import generate_dirty_tables
from tillstone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untidy_shop(tmp_path_factory) -> str:
    """Write small tables with nulls, duplicates, ties and unparseable values, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("untidy"), generate_dirty_tables())
