"""Shared fixtures for the Spark session and the test input and output directories."""

import os
import re

import pytest
from pyspark.sql import SparkSession

from tests.crowded import write_dense_tables


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample folder {scale_factor}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Spark session without the library's config and in a non-UTC time zone, since results must depend on neither."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables large enough for every report to return rows."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of sample tables large enough to evaluate estimates and models."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables with ties, time gaps at threshold boundaries, nulls and one hot key."""
    data_dir = tmp_path_factory.mktemp("crowded")
    write_dense_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def raw(tmp_path) -> str:
    """Empty root directory for raw logs."""
    (tmp_path / "raw").mkdir()
    return str(tmp_path / "raw")


@pytest.fixture
def target(tmp_path, request) -> tuple[str, str]:
    """Output directory and a table name unique to the test."""
    return (
        str(tmp_path / "tables"),
        re.sub(r"\W", "_", request.node.name.lower(), flags=re.ASCII)[-100:],
    )
