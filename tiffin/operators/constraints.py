"""Table-level null, range, format, uniqueness and foreign-key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import parse_time_sql
from tiffin.operators.rows import union_all


class Rule(NamedTuple):
    """A validation rule for one field. ``broken`` is a SQL predicate that matches invalid rows."""

    field: str
    test: str
    broken: str


class ConstraintError(ValueError):
    """Raised when rows violate table constraints; ``violations`` holds counts per constraint."""

    def __init__(self, table: str, violations: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"Nothing was written to {table}: {summary}")
        self.violations = dict(violations)


def not_null(*fields: str) -> tuple[Rule, ...]:
    return tuple(Rule(field, "null", f"`{field}` IS NULL") for field in fields)


def not_negative(*fields: str) -> tuple[Rule, ...]:
    return tuple(Rule(field, "range", f"`{field}` < 0") for field in fields)


def in_range(field: str, low: int, high: int) -> Rule:
    return Rule(field, "range", f"`{field}` NOT BETWEEN {low} AND {high}")


def valid_time_format(field: str) -> Rule:
    return Rule(
        field, "format", f"{field} IS NOT NULL AND {parse_time_sql(field)} IS NULL"
    )


def _first_violation_sql(rules: Sequence[Rule]) -> str:
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.field}_{rule.test}'" for rule in rules
    )
    return f"CASE {cases} END" if rules else "cast(NULL AS string)"


def with_rejection_reason(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``reason`` column with the first violated rule (e.g. ``rate_range``), or null."""
    return rows.withColumn("reason", F.expr(_first_violation_sql(rules)))


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return rows.filter("reason IS NULL").drop("reason")


def filter_invalid(rows: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return rows.filter("reason IS NOT NULL")


def count_violations(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``field``, ``test`` and the ``violations`` count for each rule, in a single pass."""
    counts_sql = ", ".join(
        f"struct('{rule.field}' AS field, '{rule.test}' AS test, "
        f"count_if({rule.broken}) AS violations)"
        for rule in rules
    )
    totals = rows.groupBy(*by).agg(F.expr(f"array({counts_sql})").alias("_counts"))
    return totals.select(*by, F.inline("_counts"))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``variants``) row counts.

    As in a unique index, keys that contain a null are never considered duplicates.
    """
    non_null_keys = rows.filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    )
    variants = non_null_keys.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    totals = variants.groupBy(*key).agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("variants")
    )
    return totals.filter("copies > 1")


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return each foreign key that has no parent as ``missing_key``, with its ``child_rows`` count.

    Both inputs have one column. Children are aggregated before the join, so a hot key is one row.
    """
    foreign_keys = child_keys.toDF("missing_key").filter("missing_key IS NOT NULL")
    key_counts = foreign_keys.groupBy("missing_key").agg(
        F.count("*").alias("child_rows")
    )
    return key_counts.join(parent_keys.toDF("missing_key"), "missing_key", "left_anti")


def enforce_constraints(
    table: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    key: Sequence[str],
    taken: Mapping[str, DataFrame] | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> int:
    """Return the row count, or raise :class:`ConstraintError` if any row violates a constraint.

    Rows must satisfy ``rules`` and be unique on ``key``. ``taken`` and ``parents`` map integer
    columns to existing ids. A column in ``taken`` must be unique and must not reuse those ids; a
    column in ``parents`` is a foreign key and must reference one of them.

    Every constraint can be expressed as a count of values across the new and existing rows, so a
    single aggregation checks them all.
    """
    unique_checks = {
        f"{column}_unique": (column, ids) for column, ids in (taken or {}).items()
    }
    fk_checks = {
        f"{column}_reference": (column, ids) for column, ids in (parents or {}).items()
    }
    id_checks = unique_checks | fk_checks
    check_exprs = [
        f"coalesce({_first_violation_sql(rules)}, 'sound'), cast(NULL AS bigint), NULL",
        f"'key_unique', NULL, struct({', '.join(key)})",
        *(f"'{name}', {column}, NULL" for name, (column, _) in id_checks.items()),
    ]
    stack_expr = (
        f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (name, id, key)"
    )
    incoming = rows.selectExpr(stack_expr, "1 AS new")
    existing = [
        ids.selectExpr(f"'{name}' AS name", "id")
        for name, (_, ids) in id_checks.items()
    ]
    grouped = union_all([incoming, *existing]).groupBy("name", "id", "key")
    violation_sql = """CASE WHEN endswith(name, '_unique') THEN seen > 1
                        WHEN endswith(name, '_reference') THEN seen = new
                        ELSE true END"""
    value_counts = grouped.agg(F.expr("count(new) AS new"), F.expr("count(*) AS seen"))
    check_counts = dict(
        value_counts.filter(f"new > 0 AND {violation_sql}")
        .groupBy("name")
        .sum("new")
        .collect()
    )
    valid_count = check_counts.pop("sound", 0)
    if check_counts:
        raise ConstraintError(table, check_counts)
    return valid_count
