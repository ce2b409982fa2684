"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions, as tuples sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def create_feed_database(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB database with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for file in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL result, ignoring row order."""
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = Counter(cursor.fetchall())
    actual = Counter(map(tuple, df.collect()))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(
    df: DataFrame, column: str, metric: str = "shuffleRecordsWritten"
) -> int:
    """Execute ``df`` and sum ``metric`` over the shuffle exchanges that include ``column``."""

    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        node_value = node.metrics().apply(metric).value() if shuffles_column else 0
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return df.where(count_udf()), rows_read


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
