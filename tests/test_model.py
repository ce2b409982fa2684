"""Tests for incremental dimension and fact loads."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.sample_feeds import line
from tests.support import at, collect_sorted_rows, values
from tiffin.operators.constraints import ConstraintError
from tiffin.plans.model import jobs, published, writer
from tiffin.plans.model.loader import load_model, load_until_first_orphan
from tiffin.plans.records.quarantine import quarantine_table_spec
from tiffin.plans.warehouse.drill import InjectedFailure
from tiffin.sources.feeds import RESTAURANT_DOCS


def test_keeps_first_valid_version_and_quarantines_invalid_versions(sample, warehouse):
    sample.user(login=None, when="2023-01-01")
    first_valid_id = sample.user(name="First", when="2023-01-02")
    sample.user(name="Renamed", when="2023-01-03")
    model = load_model(sample.feeds(), warehouse, [jobs.USERS], batch_size=1)
    assert collect_sorted_rows(model.rows(jobs.USERS), "user_id", "user_name") == [
        (first_valid_id, "First")
    ]
    assert values(warehouse.table(quarantine_table_spec("users")).read(), "reason") == [
        "login_null"
    ]


def test_ignores_later_versions_of_loaded_and_pending_orders(sample, warehouse):
    sample.parents()
    sample.order("loaded")
    sample.order("waiting", user="late")
    sample.order("open", "OPEN")
    load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    sample.order(
        "loaded", "CANCELLED", placed="2024-01-20", when="2024-02-01", user="nobody"
    )
    sample.order("waiting", placed="2024-01-21", when="2024-02-01")
    sample.order("open", when="2024-02-01")
    model = load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    loaded_rows = collect_sorted_rows(
        model.rows(jobs.ORDERS), "order_key", "order_status"
    )
    assert loaded_rows == [("loaded", "CLOSED"), ("open", "CLOSED")]
    assert collect_sorted_rows(model.waiting(jobs.ORDERS), "order_key", "missing") == [
        ("waiting", "user")
    ]
    assert values(model.rows(jobs.TIMESTAMPS), "order_ts") == [at("2024-01-10 12:00")]


def test_all_payment_lines_stay_pending_until_every_product_resolves(
    sample, warehouse, large_tables
):
    sample.parents()
    sample.order()
    sample.payment(lines=[line("p1"), line("late"), line("p1")])
    sample.delivery()
    model = load_model(sample.feeds(), warehouse)
    assert model.rows(jobs.SALES_FACTS).isEmpty()
    assert values(model.waiting(jobs.SALES_FACTS), "missing") == ["product"] * 3

    sample.restaurant(
        "r2", menu=[("late", "Pie", 5), ("p1", "Copy", 1)], when="2024-02-01"
    )
    sample.delivery(pull="2024-01-13", rate=1)
    load_model(sample.feeds(), warehouse)
    sales = collect_sorted_rows(published.sales_facts(model), "line_no", "product_key")
    assert sales == [(0, "p1"), (1, "late"), (2, "p1")]
    assert collect_sorted_rows(published.delivery_facts(model)) == [
        ("d1", "o1", "c1", 5, 0, 1000)
    ]
    assert published.pending_items(model).isEmpty()


def test_recovers_from_failure_between_target_and_pending_writes(
    sample, warehouse, monkeypatch
):
    sample.restaurant(name=None)
    load_model(sample.feeds(), warehouse, [jobs.PRODUCTS])
    sample.restaurant(menu=[], when="2023-02-01")
    sample.restaurant("r2", None, [("p2", "Pie", 5)], when="2023-02-01")

    def inject_failure(*args, **kwargs):
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(writer, "upsert_into", inject_failure)
        load_model(sample.feeds(), warehouse, [jobs.PRODUCTS])
    model = load_model(sample.feeds(), warehouse, [jobs.PRODUCTS])
    assert values(model.rows(jobs.PRODUCTS), "product_key") == ["p1"]
    assert values(model.waiting(jobs.PRODUCTS), "product_key") == ["p2"]


def test_resolves_surrogate_key_collisions(sample, warehouse):
    def add_product(product: str, read_id: int, updated_at: str) -> None:
        menu = [{"_id": product, "name": product, "price": 1}]
        sample.add(RESTAURANT_DOCS, "r1", "Cafe", at(updated_at), menu, row_id=read_id)

    add_product("stored", 1, "2023-01-01")
    load_model(sample.feeds(), warehouse, [jobs.PRODUCTS])
    add_product("second", 1 + 2**48, "2023-01-02")
    add_product("third", 1 + 2**49, "2023-01-02")
    model = load_model(sample.feeds(), warehouse, [jobs.PRODUCTS])
    ids = dict(
        collect_sorted_rows(model.rows(jobs.PRODUCTS), "product_key", "product_id")
    )
    assert ids["stored"] == 2**16 and len(set(ids.values())) == 3


def test_constraint_violation_blocks_write_cursor_update_and_downstream_jobs(
    sample, warehouse
):
    sample.restaurant()
    failing_job = replace(
        jobs.RESTAURANTS,
        finish=lambda df: jobs.RESTAURANTS.finish(df).withColumn(
            "restaurant_name", F.lit(None).cast("string")
        ),
    )
    with pytest.raises(ConstraintError, match="restaurant_name_null"):
        load_model(
            sample.feeds(), warehouse, [replace(jobs.PRODUCTS, parents=(failing_job,))]
        )
    for job in (jobs.RESTAURANTS, jobs.PRODUCTS):
        assert not warehouse.table(job.table).has_files()
        assert (
            warehouse.cursor(job.name, RESTAURANT_DOCS.start).position
            == RESTAURANT_DOCS.start
        )


def test_strict_load_stops_before_first_orphan_and_resumes_from_it(sample, warehouse):
    sample.parents()
    sample.order("before", when="2024-01-10 13:00")
    sample.order("tied", when="2024-01-10 14:00")
    sample.order("blocker", when="2024-01-10 14:00", user="late")
    sample.order("after", when="2024-01-10 15:00")

    def run_load() -> tuple:
        model = load_model(sample.feeds(), warehouse, jobs.ORDERS.parents)
        load_until_first_orphan(jobs.ORDERS, sample.feeds(), warehouse)
        cursor = warehouse.cursor(jobs.ORDERS.name, at("2022-01-01"))
        return values(model.rows(jobs.ORDERS), "order_key"), cursor.position

    assert run_load() == (["before", "tied"], at("2024-01-10 13:00"))
    sample.user("late", when="2024-02-01")
    assert run_load() == (
        ["after", "before", "blocker", "tied"],
        at("2024-01-10 15:00"),
    )


def test_strict_product_load_stops_at_menu_with_missing_restaurant(sample, warehouse):
    sample.restaurant(
        "r1", menu=[("p1", "Soup", 1), ("bad", "Soup", -1)], when="2023-01-01"
    )
    sample.restaurant("late", None, [], when="2023-01-02")
    sample.restaurant(
        "r1", menu=[("p1", "Soup", 2), ("p2", "Pie", 3)], when="2023-01-03"
    )

    def run_load() -> tuple:
        model = load_model(sample.feeds(), warehouse, jobs.PRODUCTS.parents)
        load_states_df = load_until_first_orphan(
            jobs.PRODUCTS, sample.feeds(), warehouse
        )
        loaded_keys = values(model.rows(jobs.PRODUCTS), "product_key")
        return (
            collect_sorted_rows(load_states_df, "read_id", "state", "rows_added"),
            loaded_keys,
        )

    assert run_load() == ([(1, "loaded", 1), (2, "blocker", 0), (3, "held", 0)], ["p1"])
    sample.restaurant("late", menu=None, when="2023-01-04")
    assert run_load() == (
        [(2, "loaded", 0), (3, "loaded", 1), (4, "loaded", 0)],
        ["p1", "p2"],
    )


def test_strict_delivery_fact_load_resumes_within_blocked_pull(sample, warehouse):
    sample.parents()
    sample.order()
    for key, order in (("before", "o1"), ("blocker", "late"), ("after", "o1")):
        sample.delivery(key, order)

    def run_load() -> list[str]:
        model = load_model(sample.feeds(), warehouse, jobs.DELIVERY_FACTS.parents)
        load_until_first_orphan(jobs.DELIVERY_FACTS, sample.feeds(), warehouse)
        return values(published.delivery_facts(model), "delivery_key")

    assert run_load() == ["before"]
    sample.order("late", when="2024-02-01")
    assert run_load() == ["after", "before", "blocker"]


def test_unaffected_pending_rows_are_not_rewritten(sample, warehouse):
    sample.parents()
    sample.order("waiting", user="late", restaurant="later")
    model = load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    initial_files = set(model.waiting(jobs.ORDERS).inputFiles())
    sample.user("someone-else", when="2024-02-01")
    sample.order("also-waiting", user="never", when="2024-02-01")
    load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    assert initial_files < set(model.waiting(jobs.ORDERS).inputFiles())
    sample.restaurant("later", when="2024-03-01")
    load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    pending_rows = collect_sorted_rows(
        model.waiting(jobs.ORDERS), "order_key", "missing"
    )
    assert pending_rows == [("also-waiting", "user"), ("waiting", "user")]
