"""Shared fixtures: the Spark session, test data directory and an empty warehouse."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sample_feeds import SampleFeeds
from tiffin.operators import joins
from tiffin.session import build_session
from tiffin.storage import tables
from tiffin.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test inputs are too small for the optimising JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the feeds at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force jobs to use the large-table code path for every stored table."""
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)


@pytest.fixture
def bulky_batches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force operators to use the large-batch code path for every batch."""
    monkeypatch.setattr(joins, "FEW_ROWS", 0)


@pytest.fixture
def sample(spark: SparkSession) -> SampleFeeds:
    return SampleFeeds(spark)
