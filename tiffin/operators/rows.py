"""Small helpers for shaping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a costly SQL expression so that later filters use it rather than evaluate it again.

    A filter on a plain projection is pushed below it with a copy of the expression; a filter on
    the output of a generator stays where it is.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def explode_items(rows: DataFrame, items: str, position: str) -> DataFrame:
    """One row per struct in the array ``items``: the parent's columns, its position and fields."""
    exploded = rows.selectExpr("*", f"posexplode({items}) AS ({position}, _item)")
    return exploded.selectExpr(f"* EXCEPT ({items}, _item)", "_item.*")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of all parts; a column that a part lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def labelled_union(label: str, parts: Mapping[object, DataFrame]) -> DataFrame:
    """All rows of all parts, with each part's name in a leading column ``label``."""
    return union_all(
        part.select(F.lit(name).alias(label), "*") for name, part in parts.items()
    )
