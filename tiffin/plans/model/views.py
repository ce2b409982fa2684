"""Reporting views of the model, either read from stored tables or derived on the fly.

In these views ``*_key`` is always a source system's natural key and ``*_id`` is always the join key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.operators.resolve import ParentTable, ready, waiting
from tiffin.plans.model.jobs import ModelJob
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import checkpoint
from tiffin.storage.warehouse import Warehouse


class Model(ABC):
    """Read interface for the dimensions, the facts and their pending rows."""

    @abstractmethod
    def rows(self, job: ModelJob) -> DataFrame:
        """Return the rows of a dimension or fact table."""

    @abstractmethod
    def waiting(self, job: ModelJob) -> DataFrame:
        """Return the pending rows: valid candidates that lack the parent named in ``missing``."""

    def facts(self, job: ModelJob, months: Collection[date] | None = None) -> DataFrame:
        """Return the facts for orders placed in ``months`` (month start dates), by default all."""
        df = self.rows(job)
        return df if months is None else df.filter(F.col("order_month").isin(*months))

    def attach(self, df: DataFrame, dimension: ModelJob, *attributes: str) -> DataFrame:
        """Add a dimension's attributes to ``df``, skipping the join if all are already present."""
        missing_columns = [
            attribute for attribute in attributes if attribute not in df.columns
        ]
        if not missing_columns:
            return df
        dimension_df = self.rows(dimension).select(
            dimension.id_column, *missing_columns
        )
        return lookup_join(df, dimension_df, [dimension.id_column], "inner")


def _as_parent(job: ModelJob, df: DataFrame) -> ParentTable:
    return ParentTable(
        job.entity, df.select(*job.key, job.id_column, *job.passes_on), job.key[0]
    )


class StoredModel(Model):
    """A model backed by the tables of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def rows(self, job: ModelJob) -> DataFrame:
        stored = self._warehouse.table(job.table).read()
        return stored.toDF(*job.view_names(stored.columns))

    def waiting(self, job: ModelJob) -> DataFrame:
        return self._warehouse.table(job.pending).read()

    def parent(self, job: ModelJob, children: DataFrame) -> ParentTable:
        """Return a dimension pruned to the rows that ``children`` may reference."""
        keys = children.select(*job.key).toDF(*job.table.key)
        stored = self._warehouse.table(job.table).read_for(keys)
        return _as_parent(job, stored.toDF(*job.view_names(stored.columns)))


class DerivedModel(Model):
    """A model that derives the result of a full load from the feeds without writing any tables.

    Intended for ad hoc reports. Natural keys serve as ids, and facts keep all their order's columns.
    """

    def __init__(self, feeds: Feeds) -> None:
        self._feeds = feeds
        self._routed: dict[ModelJob, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> DerivedModel:
        return cls(Feeds.from_folder(spark, folder))

    def rows(self, job: ModelJob) -> DataFrame:
        return ready(self._route(job))

    def waiting(self, job: ModelJob) -> DataFrame:
        return waiting(self._route(job))

    def attach(self, df: DataFrame, dimension: ModelJob, *attributes: str) -> DataFrame:
        keyed = df.withColumn(dimension.key[0], F.col(dimension.id_column))
        return super().attach(keyed, dimension, *attributes)

    def pinned(self, job: ModelJob) -> DerivedModel:
        """Checkpoint one table so that a report using it several times does not recompute it."""
        self._routed[job] = checkpoint(self._route(job).select(*job.routed_columns))
        return self

    def _route(self, job: ModelJob) -> DataFrame:
        if job not in self._routed:
            # A parent derived from the same candidate rows as its child cannot be missing.
            implied_parents = [
                parent for parent in job.parents if parent.intake is job.intake
            ]
            lookup_parents = [
                parent for parent in job.parents if parent not in implied_parents
            ]
            id_columns = {j.id_column: F.col(j.key[0]) for j in (job, *implied_parents)}
            candidates = job.intake.all_offers(self._feeds)
            # Candidates with nested items are read twice, so checkpoint them to avoid reparsing.
            candidates = (
                checkpoint(candidates) if job.item else candidates
            ).withColumns(id_columns)
            parents = [
                _as_parent(parent, self.rows(parent)) for parent in lookup_parents
            ]
            self._routed[job] = job.finish(job.link(candidates, parents))
        return self._routed[job]
