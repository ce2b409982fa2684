"""The root directory for all tables and cursors."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiffin.operators.batches import Position
from tiffin.storage.cursors import Cursor
from tiffin.storage.files import Location
from tiffin.storage.scratch import new_shared_location
from tiffin.storage.tables import Table, TableSpec


class Warehouse:
    """Access to tables at ``<path>/<layer>/<table>`` and cursors at ``<path>/cursors/<job>``.

    Loads are staged and tracked in ``<path>/loads``, and superseded files are retained in
    ``<path>/history``. A new process resumes where the previous one stopped. A ``read_only``
    instance never recovers another process's partially committed load; it raises an error instead.
    """

    def __init__(self, spark: SparkSession, path: str, read_only: bool = False) -> None:
        self._read_only = read_only
        self.spark = spark
        self.location = Location(spark, path)
        self._tables: dict[str, Table] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory for a one-off run."""
        return cls(spark, new_shared_location(spark, "warehouse").path)

    def table(self, spec: TableSpec) -> Table:
        table_path = f"{spec.layer}/{spec.name}"
        return self._tables.setdefault(
            table_path, Table(spec, self.location, self._read_only)
        )

    def cursor(self, job: str, start: Position) -> Cursor:
        return Cursor(self.location, job, start)
