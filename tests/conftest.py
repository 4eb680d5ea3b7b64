"""Fixtures for the shared Spark session and data folder, and a per-test lake and landing area."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.storage.lake import Lake
from tests.samples import LandingArea

pytest.register_assert_rewrite("tests.comparison")

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Keep filters from being truncated in query plans.
    "spark.sql.maxMetadataStringLength": "2000",
    # Recovery tests delete shuffle output far more often than a real cluster loses it.
    "spark.stage.maxConsecutiveAttempts": "1000",
    # Tests run many tiny jobs, where compilation takes longer than execution.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]").config(map=_SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path: Path) -> LandingArea:
    return LandingArea(tmp_path / "landing")
