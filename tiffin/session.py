"""Spark session setup for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions at runtime; see ``operators.joins.lookup_join``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A warehouse run compiles several hundred distinct stages and repeats them on every run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
