"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.storage.files import COMPRESSION, Location


def _get_shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tiffin-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def new_shared_location(spark: SparkSession, prefix: str) -> Location:
    """Return a new, unique location in the shared directory."""
    return Location(spark, _get_shared_root(spark)) / f"{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for later reuse and truncate its lineage."""
    _get_shared_root(df.sparkSession)
    return _reset_inflated_size_estimate(df.checkpoint())


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate if it no longer fits in a signed 64-bit integer.

    A checkpoint inherits its plan's estimate, in which every join multiplies its input sizes. In a
    loop the number of digits then doubles with each iteration, until planning takes hours.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return df
    java_session = spark._jsparkSession
    schema = df._jdf.schema()
    jdf = java_session.internalCreateDataFrame(query_execution.toRdd(), schema, False)
    return DataFrame(jdf, spark)


class Scratch:
    """Context manager for a job's temporary Parquet tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_shared_location(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        fs, scratch_path = self._folder.hadoop()
        fs.delete(scratch_path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that later steps do not recompute it."""
        path = (self._folder / uuid4().hex).path
        df.write.parquet(path, compression=COMPRESSION)
        return self._folder.spark.read.schema(df.schema).parquet(path)
