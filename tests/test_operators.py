"""Test generic operators against hand-computed results and brute-force implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, settings, collect_sorted_rows, values
from tiffin.operators import batches, constraints, joins, running
from tiffin.operators.batches import high_water_mark, get_next_batch
from tiffin.operators.chains import traverse_chain
from tiffin.operators.components import connected_components
from tiffin.operators.merge import collapse_changes, filter_new_keys, upsert
from tiffin.operators.resolve import (
    ParentTable,
    require_all_item_parents,
    find_first_unmatched,
    resolve,
    with_load_state,
)
from tiffin.operators.versions import first_per_key, last_per_key

VERSIONED_SCHEMA = "key string, version int, a string, b string"


@pytest.fixture
def many_blocks(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_first_and_last_per_key_use_sort_order_not_input_order(spark):
    df = create_df(
        spark,
        VERSIONED_SCHEMA,
        [("k", 2, None, "y"), ("k", 1, "x", None), (None, 5, "n", "n")],
    )
    assert values(first_per_key(df, ["key"], ["version"]), "a") == ["n", "x"]
    assert values(last_per_key(df, ["key"], ["version"]), "a") == [None, "n"]


def test_upsert_inserts_updates_to_null_and_preserves_unmatched_rows(spark):
    target_df = create_df(
        spark, VERSIONED_SCHEMA, [("kept", 1, "a", "b"), ("hit", 1, "a", "b")]
    )
    batch_df = create_df(
        spark, VERSIONED_SCHEMA, [("hit", 2, None, "B"), ("new", None, None, None)]
    )
    unmatched_rows = [("kept", 1, "a", "b"), ("new", None, None, None)]
    assert collect_sorted_rows(upsert(target_df, batch_df, ["key"])) == [
        ("hit", 2, None, "B"),
        *unmatched_rows,
    ]
    assert collect_sorted_rows(upsert(target_df, batch_df, ["key"], update=["a"])) == [
        ("hit", 1, None, "b"),
        *unmatched_rows,
    ]
    assert values(filter_new_keys(batch_df, target_df, ["key"]), "key") == ["new"]


def test_versioned_upsert_ignores_stale_and_duplicate_versions(spark):
    target_df = create_df(
        spark, VERSIONED_SCHEMA, [(key, 2, "old", "") for key in "xyz"]
    )
    batch_df = create_df(
        spark,
        VERSIONED_SCHEMA,
        [(key, n, "new", "") for n, key in enumerate("xyz", start=1)],
    )
    merged_df = upsert(target_df, batch_df, ["key"], version=["version"])
    assert collect_sorted_rows(merged_df, "key", "a") == [
        ("x", "old"),
        ("y", "old"),
        ("z", "new"),
    ]


def test_collapse_changes_combines_columns_from_first_and_last_versions(spark):
    df = create_df(
        spark,
        VERSIONED_SCHEMA,
        [("k", 3, None, "3"), ("k", 1, "1", None), ("k", 2, "2", "2")],
    )
    assert collect_sorted_rows(collapse_changes(df, ["key"], ["version"], ["a"])) == [
        ("k", 1, None, None)
    ]


def test_missing_parent_flags_row_flags_group_or_blocks_load(spark):
    child_rows = [(1, "g1", "p"), (2, "g2", "p"), (3, "g2", None), (4, "g3", "p")]
    parent = ParentTable(
        "owner", create_df(spark, "ref string, owner_id int", [("p", None)]), "ref"
    )
    resolved_df = resolve(
        create_df(spark, "n int, group string, ref string", child_rows), [parent]
    )
    assert values(resolved_df.filter("missing = 'owner'"), "n") == [3]
    items_expr = F.expr("collect_list(struct(ref)) AS items")
    groups_df = resolve(resolved_df.groupBy("group").agg(items_expr), [])
    checked_groups_df = require_all_item_parents(groups_df, "group", "items", parent)
    assert collect_sorted_rows(checked_groups_df, "group", "missing") == [
        ("g1", None),
        ("g2", "owner"),
        ("g3", None),
    ]
    load_states_df = with_load_state(
        resolved_df, find_first_unmatched(resolved_df, ["n"])
    )
    states = dict(collect_sorted_rows(load_states_df, "n", "state"))
    assert states == {1: "loaded", 2: "loaded", 3: "blocker", 4: "held"}
    matched_df = resolved_df.filter("n != 3")
    assert (
        values(
            with_load_state(matched_df, find_first_unmatched(matched_df, ["n"])),
            "state",
        )
        == ["loaded"] * 3
    )


def test_batch_boundary_does_not_split_tied_cursor_values(spark):
    df = create_df(spark, "n bigint", [(n,) for n in (0, 1, 2, 2, 2, 3, None)])
    assert values(get_next_batch(df, "n", 0, 2), "n") == [1, 2, 2, 2]
    assert high_water_mark(df, "n", 0, 2) == (2, 4)
    assert high_water_mark(df, "n", -1) == (3, 6)
    assert high_water_mark(df, "n", 3, 2) is None


def test_batch_boundaries_are_exact_for_large_backlog(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_SORTED_VALUES", 2)
    ids = [*range(10), *[10] * 30, 11, 5000, 5001, 2**62]
    timestamps = [
        at("2024-03-10 02:30") + timedelta(microseconds=min(n, 10**15)) for n in ids
    ]
    df = create_df(spark, "id bigint, ts timestamp_ntz", zip(ids, timestamps))
    for limit in (1, 10, 11, 42, 50):
        last_id = ids[:limit][-1]
        size = sum(n <= last_id for n in ids)
        assert high_water_mark(df, "id", -1, limit) == (last_id, size)
        assert high_water_mark(df, "ts", at("2022-01-01"), limit) == (
            timestamps[size - 1],
            size,
        )
    assert values(batches.get_next_distinct_values(df, "id", 8, 3), "id") == [9, 10, 11]
    assert values(batches.get_next_distinct_values(df, "id", 5000, 3), "id") == [
        5001,
        2**62,
    ]


def test_enforce_constraints_counts_valid_rows_and_reports_all_violations(spark):
    def validate_rows(*rows):
        return constraints.enforce_constraints(
            "t",
            create_df(spark, "id bigint, key string, rate int, parent_id bigint", rows),
            (*constraints.not_null("rate"), constraints.in_range("rate", 0, 5)),
            ["key"],
            taken={"id": create_df(spark, "id bigint", [(9,), (8,), (8,)])},
            parents={"parent_id": create_df(spark, "id bigint", [(1,), (2,)])},
        )

    assert validate_rows() == 0
    assert validate_rows((1, "a", 0, 1), (2, "b", 5, 1)) == 2
    with pytest.raises(constraints.ConstraintError) as exc_info:
        validate_rows((1, "a", 6, 1), (1, "a", None, 3), (9, "b", 1, 3))
    assert exc_info.value.violations == {
        "rate_range": 1,
        "rate_null": 1,
        "key_unique": 2,
        "id_unique": 3,
        "parent_id_reference": 2,
    }


@pytest.mark.parametrize(
    "listed, limit, expected", [(10, 10, [3, 6]), (0, 2, [3, 6]), (0, 1, [3, 4, 5, 6])]
)
def test_prefilter_keeps_all_matches_with_or_without_broadcast(
    spark, monkeypatch, listed, limit, expected
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys_df = create_df(spark, "id bigint", [(3,), (6,), (6,), (None,)])
    assert values(joins.prefilter_by_keys(spark.range(10), keys_df), "id") == expected
    assert joins.prefilter_by_keys(spark.range(10), keys_df.filter("false")).isEmpty()


@pytest.mark.parametrize(
    "fold, brute", [(running.SUM, sum), (running.MAX, max), (running.MIN, min)]
)
def test_running_aggregates_carry_across_partitions(spark, many_blocks, fold, brute):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "m", "z"]
    rows = [
        (n, rng.choice(groups), rng.choice([None, *range(-9, 9)])) for n in range(400)
    ]
    expected, seen = [], defaultdict(list)
    for n, group, value in rows:
        expected.append((n, brute(seen[group]) if seen[group] else None))
        seen[group] += [] if value is None else [value]
    unordered_df = create_df(
        spark, "n int, g string, v int", rng.sample(rows, len(rows))
    )
    result_df = running.with_preceding_aggregate(
        unordered_df, "before", fold, "v", ["n"], by=["g"]
    )
    assert collect_sorted_rows(result_df, "n", "before") == expected


def test_sequence_numbers_are_gapless_and_ordered_across_partitions(spark, many_blocks):
    df = spark.range(500).repartition(5)
    numbered_df, last_seq = running.assign_sequence_numbers(
        df, "seq", [F.desc("id")], after=2**40
    )
    assert collect_sorted_rows(numbered_df, "id", "seq") == [
        (n, 2**40 + 500 - n) for n in range(500)
    ]
    assert last_seq == 2**40 + 500
    assert (
        running.assign_sequence_numbers(df.filter("false"), "seq", ["id"], after=7)[1]
        == 7
    )


def test_as_of_join_matches_brute_force(spark, many_blocks):
    rng = random.Random(2)
    rows = [(n, rng.choice("aaab"), rng.randrange(50)) for n in range(200)]
    versions = [("a", valid_from) for valid_from in (5, 6, 30, 49)]
    matched_df = running.with_as_of_version(
        create_df(spark, "n int, g string, at int", rows),
        "at",
        ["n"],
        create_df(spark, "g string, since int", versions),
        "since",
        by=["g"],
    )
    assert collect_sorted_rows(matched_df, "n", "since") == [
        (
            n,
            max(
                (
                    valid_from
                    for key, valid_from in versions
                    if key == group and valid_from <= event_time
                ),
                default=None,
            ),
        )
        for n, group, event_time in rows
    ]


def test_multilevel_chain_traversal_matches_sequential_traversal(spark):
    rng = random.Random(3)
    edges_by_group = {
        group: {n: n + rng.randint(1, 3) for n in range(4000)} for group in "ab"
    }
    edges_by_group["b"] |= dict.fromkeys(range(500, 503), 1500)
    expected = []
    for group, successors in edges_by_group.items():
        node, path = 0, []
        while node in successors:
            path.append((group, node, len(path)))
            node = successors[node]
        expected += path
    rows = [
        (group, *edge)
        for group, successors in edges_by_group.items()
        for edge in successors.items()
    ]
    chain_df = traverse_chain(
        create_df(spark, "g string, node bigint, next bigint", rows), ["g"], 4003, 3
    )
    assert collect_sorted_rows(chain_df) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, n) for n in range(1001, 1100))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    components = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(range(1000, 1100)),
        {2000, 2001},
    ]
