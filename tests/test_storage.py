"""Tests for table storage, cursors and scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.support import at, create_df, get_physical_plan, collect_sorted_rows, values
from tiffin.operators.constraints import ConstraintError, not_negative
from tiffin.storage import tables
from tiffin.storage.cursors import consume_batches
from tiffin.storage.files import ConcurrentWriteError, Location, StateFile
from tiffin.storage.scratch import Scratch, checkpoint, new_shared_location
from tiffin.storage.sinks import append_new, checked, upsert_into
from tiffin.storage.tables import LOAD_NO, TableSpec
from tiffin.storage.warehouse import Warehouse

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
SPEC = TableSpec(
    "test",
    "amounts",
    {"key": "string", "day": "date", "amount": "int", "month": "date"},
    key=("key",),
    partition_by="month",
    month_of="day",
    rules=not_negative("amount"),
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "key string, day date, amount int", records
    )


@pytest.fixture(params=["small", "large"])
def table(request, warehouse, rows):
    if request.param == "large":
        request.getfixturevalue("large_tables")
    seeded_table = warehouse.table(SPEC)
    seeded_table.append(rows(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    return seeded_table


def amounts(table) -> dict[str, int]:
    """Return amounts by key, asserting that keys are unique and a direct Parquet read matches."""
    pairs = collect_sorted_rows(table.read(), "key", "amount")
    assert len(pairs) == len(dict(pairs))
    assert (
        collect_sorted_rows(
            table.spark.read.parquet(table.location.path), "key", "amount"
        )
        == pairs
    )
    return dict(pairs)


def read_superseded_keys(table) -> list[str]:
    history_dir = Path(table.location.path).parents[1] / "history"
    return sorted(
        key
        for file in history_dir.rglob("*.parquet")
        for key in pd.read_parquet(file).key
    )


def test_unwritten_table_reads_as_empty(warehouse):
    empty_df = warehouse.table(SPEC).read()
    assert (empty_df.dtypes, empty_df.collect()) == (list(SPEC.columns.items()), [])


def test_failed_load_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("key", "day", "int(raise_error(key)) AS amount")
        )
    assert amounts(table) == {"a": 1, "b": 2}
    table.append(rows(("c", JANUARY, 3)))
    assert amounts(table) == {"a": 1, "b": 2, "c": 3}


def test_empty_partition_overwrite_clears_only_that_partition(table, rows):
    table.replace_partitions(rows(), {"2024-01-01"})
    assert amounts(table) == {"b": 2}
    assert read_superseded_keys(table) == ["a"]


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    january_files = {file for file in table.read().inputFiles() if "2024-01-01" in file}
    for _ in range(2):
        upsert_into(table, rows(("b", date(2024, 3, 1), 20), ("c", FEBRUARY, 30)))
        assert amounts(table) == {"a": 1, "b": 20, "c": 30}
    assert january_files < set(table.read().inputFiles()) and read_superseded_keys(
        table
    ) == ["b"]
    upsert_into(table, rows(("a", JANUARY, 0), ("d", JANUARY, 0)), keep_if="amount > 0")
    assert amounts(table) == {"b": 20, "c": 30}


def test_noop_upserts_and_appends_write_nothing(table, rows):
    initial_state = table.load_no, table.read().inputFiles()
    upsert_into(table, rows(("a", JANUARY, 1)))
    upsert_into(table, rows(("b", JANUARY, 99)), version=["day"])
    upsert_into(table, rows(("a", JANUARY, 99)), update=["day"])
    append_new(table, rows(("a", JANUARY, 99)))
    assert (table.load_no, table.read().inputFiles()) == initial_state


def test_single_row_update_rewrites_one_bounded_file(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "FILE_ROWS", 50)
    table = warehouse.table(SPEC)
    table.append(rows(*((f"k{n:03}", JANUARY, n) for n in range(400))))
    upsert_into(table, rows(("k007", JANUARY, 0), ("k399", JANUARY, 399)))
    assert len(amounts(table)) == 400 and len(read_superseded_keys(table)) == 50
    upsert_into(table, rows(("k007", JANUARY, 1)))
    assert len(read_superseded_keys(table)) == 51


def test_updating_recent_rows_rewrites_only_their_shard(warehouse, rows):
    table = warehouse.table(replace(SPEC, shards=4))
    daily_records = [(f"k{day:02}", date(2024, 1, day)) for day in range(1, 32)]
    table.append(rows(*((key, day, 0) for key, day in daily_records)))
    upsert_into(table, rows(*((key, day, 1) for key, day in daily_records[-5:])))
    assert sum(amounts(table).values()) == 5
    assert read_superseded_keys(table) == [key for key, _ in daily_records[-7:]]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_upsert_completes_on_restart(
    spark, warehouse, rows, monkeypatch, moves
):
    warehouse.table(SPEC).append(rows(("a", JANUARY, 1), ("b", JANUARY, 2)))
    original_move = Location.move_to
    allowed_moves = iter(range(moves))

    def move_or_fail(file: Location, target: Location) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("power cut")
        original_move(file, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_or_fail)
        upsert_into(warehouse.table(SPEC), rows(("b", FEBRUARY, 20)))
    with pytest.raises(ConcurrentWriteError):
        Warehouse(spark, warehouse.location.path, read_only=True).table(SPEC).read()
    recovered_table = Warehouse(spark, warehouse.location.path).table(SPEC)
    assert (
        amounts(recovered_table) == {"a": 1, "b": 20} and recovered_table.load_no == 2
    )


def test_append_new_is_idempotent(table, rows):
    for _ in range(2):
        append_new(table, rows(("a", FEBRUARY, 10), ("c", FEBRUARY, 3)))
    assert amounts(table) == {"a": 1, "b": 2, "c": 3}
    assert table.load_no == 2


def test_compaction_preserves_rows_and_incremental_reads(warehouse, rows):
    table = warehouse.table(replace(SPEC, columns={**LOAD_NO, **SPEC.columns}))
    table.append(rows(("a", JANUARY, 1), ("b", FEBRUARY, 2)))
    table.append(rows(("c", JANUARY, 3)))
    assert (table.compact(), table.compact()) == (2, 0)
    assert amounts(table) == {"a": 1, "b": 2, "c": 3}
    assert len(table.read().inputFiles()) == 2 and read_superseded_keys(table) == [
        "a",
        "c",
    ]
    assert values(table.read(after_load=1), "key") == ["c"]
    assert table.read(after_load=2).isEmpty()


def test_small_key_lookup_uses_predicate_pushdown(table, rows, large_tables):
    matched_df = table.read_for(
        rows(("a", None, None), ("z", None, None)).select("key")
    )
    assert "PushedFilters: [In(key" in get_physical_plan(matched_df) and values(
        matched_df, "key"
    ) == ["a"]


def test_constraint_violations_raise_before_write(rows):
    invalid_df = rows(("a", JANUARY, -1), ("a", JANUARY, 1))
    with pytest.raises(ConstraintError, match="amount_range.*key_unique"), checked(
        SPEC, invalid_df
    ):
        pytest.fail("faulty rows were handed over")


def test_paths_support_spaces_and_commas(spark, tmp_path, rows):
    table = Warehouse(spark, f"{tmp_path}/my files, old/").table(SPEC)
    table.append(rows(("a", JANUARY, 1)))
    upsert_into(table, rows(("a", JANUARY, 3), ("b", JANUARY, 2)))
    assert amounts(table) == {"a": 3, "b": 2}


def test_reader_sees_writes_from_another_table_instance(spark, warehouse, table, rows):
    assert amounts(table) == {"a": 1, "b": 2}
    writer = Warehouse(spark, warehouse.location.path).table(SPEC)
    writer.replace(rows(("c", JANUARY, 3)))
    writer.append(rows(("d", JANUARY, 4)))
    assert amounts(table) == {"c": 3, "d": 4}


def test_conflicting_state_write_fails(spark, tmp_path):
    state = StateFile(Location(spark, str(tmp_path)))
    state.write(1, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        state.write(1, {"by": "second"})
    assert state.read() == (1, {"by": "first"})


def test_cursor_preserves_microseconds_and_is_monotonic(warehouse):
    start = at("2022-01-01")
    later = at("2024-03-10 02:30:00.000001")
    warehouse.cursor("job", start).advance(later, rows=3)
    warehouse.cursor("job", start).advance(at("2023-01-01"), rows=5)
    cursor = warehouse.cursor("job", start)
    assert (cursor.position, cursor.rows_read) == (later, 3)


def test_failed_batch_is_retried_on_next_run(spark, warehouse):
    cursor, batches = warehouse.cursor("job", -1), []

    def load_batch(batch_df):
        batches.append(values(batch_df, "id"))
        if len(batches) == 2:
            raise OSError("disk full")

    with pytest.raises(OSError):
        consume_batches([cursor], spark.range(5), "id", load_batch, batch_size=2)
    consume_batches([cursor], spark.range(5), "id", load_batch, batch_size=2)
    assert batches == [[0, 1], [2, 3], [2, 3], [4]]
    assert (cursor.position, cursor.rows_read) == (4, 5)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_bounds_size_estimates_in_iterative_joins(spark):
    rows = spark.range(3)
    for _ in range(6):
        rows = checkpoint(rows.join(rows.select("id"), "id"))
        assert rows._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert values(rows, "id") == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_location(session, "scratch")
