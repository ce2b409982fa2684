"""Tables stored as plain partitioned Parquet directories that any Parquet reader can query.

Each load is written to a staging directory and then moved into place, so a failed load leaves the
table unchanged and a load can read the rows it overwrites. A table supports one writer at a time.
There is no snapshot isolation: materialize any result that must stay valid after a later load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil
from posixpath import dirname
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import month_start
from tiffin.operators.constraints import Rule
from tiffin.operators.joins import prefilter_by_keys
from tiffin.storage.files import COMPRESSION, Location
from tiffin.storage.swap import PIECE_COLUMN, TableSwap

# Up to this size, joining the full table is cheaper than prefiltering it by key.
LARGE_TABLE_BYTES = 256 * 2**20
# Maximum rows per file, which also limits how many rows a single-row update can rewrite.
FILE_ROWS = 500_000
# Skip the rebalance shuffle if the current partitioning averages at least this many rows per file.
TARGET_FILE_ROWS = 20_000
# Optional audit column, populated with the number of the load that wrote the row.
LOAD_NO = {"load_no": "bigint"}
# Column that ``Table.read_for`` can add with the relative path of each row's data file.
FILE_COLUMN = "file_"

# The false positive rate is low enough for a lookup of a few thousand keys to skip most files.
_BLOOM_FILTER_OPTIONS = {
    "enabled": "true",
    "fpp": "0.00001",
    "adaptive.enabled": "true",
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Table definition: schema, key, partitioning and constraints.

    If ``month_of`` is set, the partition column is derived as the first day of that column's month.
    ``shards`` splits each load's output for a partition into that many files, even at moderate
    sizes, so a later update rewrites only part of it. Monthly partitions are sharded by day,
    because updates target recent rows. All other tables are sharded by key hash.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: str | None = None
    rules: tuple[Rule, ...] = ()
    references: Mapping[str, TableSpec] = field(default_factory=dict)
    month_of: str | None = None
    shards: int = 1

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        if self.month_of:
            rows = rows.withColumn(self.partition_by, month_start(self.month_of))
        casts = [
            f"cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return rows.selectExpr(*casts)


class Table:
    """A table stored at ``<warehouse>/<layer>/<name>``. It reads as empty until its first load."""

    def __init__(
        self, spec: TableSpec, warehouse: Location, read_only: bool = False
    ) -> None:
        self.spec = spec
        self.spark = warehouse.spark
        self.location = warehouse / spec.layer / spec.name
        self._swap = TableSwap(warehouse, f"{spec.layer}/{spec.name}", read_only)
        # Only a load changes the directory, so the file listing can be cached per load number.
        self._size_after = lru_cache(maxsize=1)(lambda load_no: self._measure())
        self._rows_after = lru_cache(maxsize=1)(lambda load_no: self._open())

    @property
    def load_no(self) -> int:
        """The 1-based number of the last load that changed the table or its metadata."""
        return self._swap.progress()[0]

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that loads committed along with their rows."""
        return self._swap.progress()[1]

    def has_files(self) -> bool:
        return self._size_after(self.load_no) > 0

    def is_large(self) -> bool:
        return self._size_after(self.load_no) > LARGE_TABLE_BYTES

    def read(self, after_load: int = 0) -> DataFrame:
        """Read all rows, or only those written after ``after_load`` (requires ``LOAD_NO``)."""
        df = self._rows_after(self.load_no)
        return df.filter(f"load_no > {after_load:d}") if after_load else df

    def read_for(self, keys_df: DataFrame, with_file: bool = False) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``.

        ``keys_df`` must have a single column, named as in the table. Prefiltering lets a small
        batch be joined to a large table without shuffling the full table.
        """
        df = self._with_file(self.read()) if with_file else self.read()
        return prefilter_by_keys(df, keys_df) if self.is_large() else df

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files and add ``FILE_COLUMN``."""
        return self._with_file(self._parquet(*(self.location / name for name in files)))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema, setting the next load number if the table tracks it."""
        if "load_no" in self.spec.columns:
            rows = rows.withColumn("load_no", F.lit(self.load_no + 1))
        return self.spec.conform(rows)

    def append(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], object] | None = None,
        rereadable: bool = False,
        **notes: Any,
    ) -> None:
        """Append rows. ``validate`` receives the staged rows and can raise to abort the load.

        Set ``rereadable`` if the input is cheap to scan twice. Its distribution is then checked
        first, and it is shuffled only if it would otherwise produce small files.
        """
        self._load(self._in_shards(self.conform(rows), rereadable), [], notes, validate)

    def append_as_they_lie(
        self, rows: DataFrame, pre_commit: Callable[[DataFrame], dict[str, Any]]
    ) -> None:
        """Append rows to an unpartitioned, unsharded table without sorting them.

        The input must already be sorted by key within each Spark partition. ``pre_commit`` receives
        the staged rows, so an expensive input can be reused without a temporary copy. It returns
        the metadata to commit with them, or raises to abort the load.
        """
        writer = (
            self.conform(rows)
            .withColumn(PIECE_COLUMN, F.lit(0))
            .write.partitionBy(PIECE_COLUMN)
        )
        with self._swap.draft() as staging_dir:
            data_dir = staging_dir / "new"
            writer.options(maxRecordsPerFile=FILE_ROWS).parquet(
                data_dir.path, compression=COMPRESSION
            )
            staged_df = (
                self.spark.read.schema(self.spec.schema)
                .parquet(data_dir.path)
                .drop(PIECE_COLUMN)
            )
            self._swap.publish(staging_dir, [], pre_commit(staged_df))

    def replace(self, rows: DataFrame, rereadable: bool = False, **notes: Any) -> None:
        self._load(
            self._in_shards(self.conform(rows), rereadable), self._files(), notes
        )

    def replace_partitions(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Truncate the given partitions and append ``rows``."""
        prefixes = tuple(
            f"{self.spec.partition_by}={partition}/" for partition in partitions
        )
        files = [name for name in self._files() if name.startswith(prefixes)]
        self._load(self._in_shards(self.conform(rows)), files, {})

    def replace_files(
        self, files: Collection[str], rows: DataFrame, rereadable: bool = False
    ) -> None:
        """Replace ``files`` with ``rows``, which must have ``FILE_COLUMN`` (null for changed rows).

        The unchanged rows of each source file are written to their own file. This keeps cold rows
        separate from frequently updated rows, so they are not rewritten together.
        """
        file_group = F.coalesce(F.md5(FILE_COLUMN), self._shard().cast("string"))
        rows = rows.withColumn(PIECE_COLUMN, file_group).drop(FILE_COLUMN)
        self._load(self._balanced(rows, rereadable), files, {})

    def note(self, **notes: Any) -> None:
        """Commit metadata without changing any rows."""
        with self._swap.draft() as staging_dir:
            self._swap.publish(staging_dir, [], notes)

    def compact(self) -> int:
        """Compact files that are less than half full and return how many were merged.

        Rows are clustered by key and written with a Bloom filter, so selective lookups skip most of
        the data. Tables with ``month_of`` are clustered by that column instead, because updates
        target recent rows.
        """
        if not self.has_files():
            return 0
        row_counts_df = self._with_file(self.read()).groupBy(FILE_COLUMN).count()
        small_files = dict(
            row_counts_df.filter(F.col("count") < FILE_ROWS / 2).collect()
        )
        files_per_partition = Counter(map(dirname, small_files))
        small_files = {
            name: count
            for name, count in small_files.items()
            if files_per_partition[dirname(name)] > 1
        }
        if not small_files:
            return 0
        range_cols = [*self._partitioning, self.spec.month_of or self.spec.key[0]]
        num_partitions = ceil(sum(small_files.values()) / FILE_ROWS)
        df = (
            self.read_files(small_files)
            .drop(FILE_COLUMN)
            .repartitionByRange(num_partitions, *range_cols)
        )
        key = self.spec.key[0]
        bloom_options = {
            f"parquet.bloom.filter.{name}#{key}": value
            for name, value in _BLOOM_FILTER_OPTIONS.items()
        }
        self._load(
            df.withColumn(PIECE_COLUMN, F.lit(0)), small_files, {}, **bloom_options
        )
        return len(small_files)

    @property
    def _partitioning(self) -> list[str]:
        return [self.spec.partition_by] if self.spec.partition_by else []

    def _files(self) -> list[str]:
        return self.location.files() if self.has_files() else []

    def _measure(self) -> int:
        return self.location.size() if self.location.exists() else 0

    def _open(self) -> DataFrame:
        if self.has_files():
            return self._parquet(self.location)
        null_exprs = (
            f"cast(NULL AS {dtype}) `{name}`"
            for name, dtype in self.spec.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _parquet(self, *locations: Location) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*(location.path for location in locations))

    def _with_file(self, rows: DataFrame) -> DataFrame:
        depth = len(self._partitioning) + 1
        return rows.withColumn(
            FILE_COLUMN, F.substring_index("_metadata.file_path", "/", -depth)
        )

    def _shard(self) -> Column:
        if self.spec.shards == 1:
            return F.lit(0)
        if self.spec.month_of:
            return F.floor(
                (F.dayofmonth(self.spec.month_of) - 1) * self.spec.shards / 31
            )
        return F.pmod(F.xxhash64(self.spec.key[0]), F.lit(self.spec.shards))

    def _in_shards(self, rows: DataFrame, rereadable: bool = False) -> DataFrame:
        rows = rows.withColumn(PIECE_COLUMN, self._shard())
        partitioned_or_sharded = self._partitioning or self.spec.shards > 1
        return self._balanced(rows, rereadable) if partitioned_or_sharded else rows

    def _makes_fair_files(self, rows: DataFrame) -> bool:
        layout_df = rows.select(
            F.spark_partition_id().alias("_task"), *self._partitioning, PIECE_COLUMN
        )
        avg_rows_per_file = (
            layout_df.groupBy(*layout_df.columns).count().agg(F.avg("count")).first()[0]
        )
        return (avg_rows_per_file or 0) >= TARGET_FILE_ROWS

    def _balanced(self, rows: DataFrame, rereadable: bool) -> DataFrame:
        """Rebalance so a small file group yields one file and a large one is split across tasks."""
        if rereadable and self._makes_fair_files(rows):
            return rows
        return rows.hint("rebalance", *self._partitioning, PIECE_COLUMN)

    def _load(
        self,
        rows: DataFrame,
        superseded: Collection[str],
        notes: dict[str, Any],
        validate: Callable[[DataFrame], object] | None = None,
        **options: str,
    ) -> None:
        partition_cols = [*self._partitioning, PIECE_COLUMN]
        writer = rows.sortWithinPartitions(
            *partition_cols, self.spec.key[0]
        ).write.partitionBy(*partition_cols)
        with self._swap.draft() as staging_dir:
            data_dir = staging_dir / "new"
            writer = writer.options(maxRecordsPerFile=FILE_ROWS, **options)
            writer.parquet(data_dir.path, compression=COMPRESSION)
            has_new_data = any("=" in name for name in data_dir.names())
            if has_new_data and validate:
                validate(
                    self.spark.read.schema(self.spec.schema)
                    .parquet(data_dir.path)
                    .drop(PIECE_COLUMN)
                )
            if has_new_data or superseded or notes or not self.load_no:
                self._swap.publish(staging_dir, superseded, notes)
