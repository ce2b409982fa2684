"""Edge-case rows for every rule. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from tests.sample_feeds import SampleFeeds, line, payload
from tests.support import at
from tiffin.sources.feeds import ORDER_DOCS

# This local time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00.999999"
SPECIAL_CHARS_TEXT = ' Zoë "Ж" \\ 🍜\n'


def add_edge_case_rows(sample: SampleFeeds) -> None:
    sample.parents()
    _add_document_edge_cases(sample)
    _add_order_edge_cases(sample)
    _add_bonus_system_edge_cases(sample)
    _add_page_edge_cases(sample)
    _add_delivery_edge_cases(sample)
    sample.cursors = {
        "bonus_users": '{"last_loaded_id": "700"}',
        "bonus_outbox": '{"last_loaded_id": 95385600000, "last_loaded_ts": "2020-01-01 00:00:00"}',
        "user_docs": '{"last_loaded_ts": "2024-02-30 00:00:00", "last_loaded_id": 4}',
        "order_docs": '{"last_loaded_ts": "2024-03-10 02:30:00.25"}',
        "restaurant_docs": '{"last_loaded_ts": "2030-01-01 00:00:00"}',
        "retired": "not json",
    }


def _add_document_edge_cases(sample: SampleFeeds) -> None:
    sample.user("", name="", login="")
    sample.user("on-the-epoch", when="2022-01-01")
    sample.user("untimed", when=None)
    sample.user("u2", login=None)
    sample.user("u2", name=SPECIAL_CHARS_TEXT, when=DST_GAP_TIMESTAMP)
    sample.user("u2", name=None, when=DST_GAP_TIMESTAMP)
    for user_id in ("u3", "u4"):
        sample.user(user_id)

    sample.restaurant(
        "nameless", None, [("shared", "Tea", 1), ("stuck", "Pie", 2)], "2022-06-01"
    )
    menu = [
        ("p2", "Rice", -1),
        ("p2", "Rice", 0),
        ("p2", "Rice", 7),
        None,
        (None, "Nut", 1),
    ]
    sample.restaurant(
        "r2", None, [*menu, ("shared", SPECIAL_CHARS_TEXT, 3)], "2023-02-01"
    )
    sample.restaurant("r2", SPECIAL_CHARS_TEXT, [("p2", "Rice", 9)], "2023-03-01")
    sample.restaurant("r2", "Diner", [("p2", "Rice", 0)], "2023-03-01")
    sample.restaurant("r2", "Diner", None, "2023-04-01")
    sample.restaurant("r2", "Diner", [("p2", "Rice", 0)], "2024-01-10 12:00")
    sample.restaurant("r2", "Diner", [], DST_GAP_TIMESTAMP)


def _add_order_edge_cases(sample: SampleFeeds) -> None:
    sample.order("o1", "OPEN", when="2024-01-10 12:01")
    sample.order("o1")
    sample.order("o1", "CANCELLED", placed="2024-01-11 09:00", when="2024-04-02")
    sample.order(
        "same-second", user="", restaurant="r2", placed="2024-01-10 12:00:00.9"
    )
    sample.order("in-gap", user="u2", placed=DST_GAP_TIMESTAMP, when=DST_GAP_TIMESTAMP)
    sample.order(
        "month-end", "CANCELLED", "2024-01-31 23:59:59.999999", "2024-03-01", user="u3"
    )
    sample.order("last-year", placed="2499-12-31 23:59:59", user="u4")
    sample.order("too-late", placed="2500-01-01")
    sample.order("too-early", placed="2021-12-31 23:59:59")
    sample.order("padded", "CLOSED ")
    sample.order("orphan", user="nobody", restaurant="nameless")
    sample.order("no-user", user=None)
    updated_at = at("2024-01-10 13:00")
    sample.add(
        ORDER_DOCS,
        "no-user",
        at("2024-01-10 12:00"),
        "CLOSED",
        {"id": "r1"},
        None,
        updated_at,
    )


def _add_bonus_system_edge_cases(sample: SampleFeeds) -> None:
    sample.rank("Tied", 9, 4000)
    sample.rank(None, 1, 1)
    sample.account(row_id=1)
    sample.account(None)
    sample.account(row_id=-1)

    unrounded_lines = [line(), line("p2", 1.005, bonus_grant=-0.004), line()]
    sample.event(
        payload("o1", unrounded_lines), row_id=sample.payment("o1", unrounded_lines)
    )
    sample.payment("o1", [line("p2", 1.01), line(), line()], when="2024-02-20")
    sample.payment("o1", [line("p2", 1.01), line()])
    sample.payment("same-second", [line("p2", 0), line("p1", bonus_payment=100)])
    sample.payment("in-gap", when=DST_GAP_TIMESTAMP, order_date="2024-03-10 02:30:00")
    sample.payment("month-end", [line(cost=999_999_999_999.994)], channel=None)
    sample.payment("month-end", [line(), line("stuck")], channel={"app": [1]})
    sample.payment("last-year", user_id=2**63 - 1, channel=True)
    sample.payment("orphan")
    sample.payment("o1", [])
    sample.event(payload(), row_id=-1)
    sample.event(payload(), kind="BONUS_TRANSACTION")
    sample.event('{"a": 1, "b": "2", "a": "3", " c\\"": " "}', kind="promo_sent")
    for raw_payload in (
        None,
        "",
        "null",
        "[]",
        f"[{payload()}]",
        payload()[:-1],
        payload() + " x",
    ):
        sample.event(raw_payload)
    for fields in (
        {"user_id": "1"},
        {"user_id": 2**63},
        {"order_date": "2024-01-10 12:00:00.5"},
    ):
        sample.payment(**fields)
    for order_id, lines in (
        (7, [line()]),
        ("o1", None),
        ("o1", line()),
        ("o1", [line(), None]),
    ):
        sample.payment(order_id, lines)
    for invalid_fields in (
        {"price": "12.5"},
        {"price": True},
        {"price": 1_000_000_000_000},
        {"quantity": 1.5},
        {"quantity": 2**31},
        {"quantity": -1},
        {"product_name": 5},
        {"bonus_payment": -0.005},
    ):
        sample.payment("o1", [line(), line(**invalid_fields)])


def _add_page_edge_cases(sample: SampleFeeds) -> None:
    sample.page([{"_id": "only-in-failed", "name": "Lee"}], "2023-10-01")
    sample.page("[] and more", "2023-10-01", 50)
    sample.page([], "2023-10-02")
    pull_date = "2024-06-01"
    sample.page(None, pull_date)
    malformed = [
        None,
        7,
        '{"_id": "in-a-string", "name": "x"}',
        ["c9"],
        {"_id": 5, "name": "Num"},
    ]
    sample.page(
        [{"_id": "c2", "name": "Max"}, *malformed, {"_id": "c3", "name": 3}], pull_date
    )
    renamed = {"_id": "c1", "name": SPECIAL_CHARS_TEXT, "age": 30}
    sample.page([{"_id": "c2", "name": None}, renamed], pull_date, 150)
    sample.page(" [ ] ", pull_date, 200)
    sample.page([{"_id": "after-the-end", "name": "Sam"}], pull_date, 250)
    sample.page({"error": "busy"}, pull_date, 300)
    sample.page({"error": "busy"}, "2024-06-02")


def _add_delivery_edge_cases(sample: SampleFeeds) -> None:
    sample.delivery("d1", rate=4)
    sample.delivery("d1", rate=6)
    sample.delivery("d1", pull="2024-01-13", rate=0, tip=0.01, address=" ÉLM Ж ")
    sample.delivery("d1", pull="2024-03-20", tip=50, address=None)
    sample.delivery(
        "d2", "same-second", address="élm ж", delivered="2024-01-10 13:30:00"
    )
    sample.delivery("d3", "same-second", address="Oak", delivered="2024-01-04 00:00:00")
    sample.delivery(
        "d4", "in-gap", pull="2024-03-11", address="oak", delivered=DST_GAP_TIMESTAMP
    )
    sample.delivery("d5", "month-end", pull="2024-02-01", address=" ", amount=2000)
    sample.delivery(
        "d6", "last-year", address="", delivered="2500-01-01 01:29:59.000001"
    )
    sample.delivery("d7", "o1", "only-in-failed", delivered="2024-01-11 00:00:00")
    sample.delivery("d8", "orphan", "nobody")
    sample.delivery(None, pull="2024-01-12")
    for i, invalid_timestamp in enumerate(
        (
            "2024-01-10 24:00:00",
            "2024-01-10 12:00:60",
            "2024-01-10T12:00:00",
            "2024-01-10 12:00:00\n",
            "2024-01-10 12:00:00.",
            "2024-01-10 12:00:00.1234567",
            "2023-02-29 12:00:00",
            "0000-01-01 00:00:00",
        )
    ):
        sample.delivery(f"bad-time-{i}", delivered=invalid_timestamp)
