import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfscope.session import session


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shelfscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    started = session(builder, tempfile.mkdtemp(prefix="shelfscope-tests-"))
    started.sparkContext.setLogLevel("ERROR")
    yield started


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shelfscope-run-")
