"""Test column expressions. The malformed JSON and timestamp strings are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.sample_feeds import line, payload
from tests.support import at, create_df, collect_sorted_rows, values
from tiffin.functions import json_text, times
from tiffin.functions.money import as_payout
from tiffin.plans.records.payments import decode_payments
from tiffin.sources.feeds import BONUS_OUTBOX


def evaluate(spark, expression: str, texts) -> dict:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", expression).collect())


def test_parses_only_valid_timestamps_in_exact_format(spark):
    expected = {
        "2024-02-29 23:59:05": at("2024-02-29 23:59:05"),
        "2024-02-29 23:59:05.12": at("2024-02-29 23:59:05.120"),
        "2024-03-10 02:30:00.123456": at("2024-03-10 02:30:00.123456"),
        "2023-02-29 00:00:00": None,
        "2024-2-9 00:00:00": None,
        " 2024-02-09 00:00:00": None,
        "2024-02-09 00:00:00Z": None,
        "2024-02-09": None,
        None: None,
    }
    assert evaluate(spark, times.parse_time_sql("text"), expected) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    row = (at("2024-03-10 02:30:05.999999"), at("2024-03-10 01:30:00"))
    result_df = create_df(spark, "ts timestamp_ntz, start timestamp_ntz", [row]).select(
        times.truncate_to_seconds("ts"),
        times.hour_start("ts"),
        times.month_start("ts"),
        times.seconds_between("start", "ts"),
        *times.calendar_parts("ts").values(),
    )
    assert tuple(result_df.first()) == (
        at("2024-03-10 02:30:05"),
        at("2024-03-10 02:00"),
        date(2024, 3, 1),
        Decimal("3605.999999"),
        *(2024, 3, 10, "02:30:05", date(2024, 3, 10)),
    )


def test_payouts_round_half_away_from_zero(spark):
    half = Decimal("0.000005")
    df = create_df(spark, "x decimal(9,6)", [(half,), (-half,), (None,)])
    assert values(df.select(as_payout("x").alias("x")), "x") == [-2 * half, 0, 2 * half]


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": {"b": 1, "b": 2}}']
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        None,
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}', '{"a": "\t"}']
    invalid += ['{"a": b, "c": 1}', '{"a": "\\x"}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, json_text.is_json_object("text"), expected) == expected


def test_variant_to_decimal_rounds_exactly_and_rejects_non_numbers(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "12e2": Decimal("1200"),
        "0.0000001": Decimal("0"),
        "999999999999.994": Decimal("999999999999.99"),
        **dict.fromkeys(["999999999999.995", "1e400", '"12"', "true", "null", "[1]"]),
    }
    decimal_expr = json_text.variant_to_decimal(
        json_text.parse_json_strict("text", "variant"), "decimal(14,2)"
    )
    assert evaluate(spark, decimal_expr, expected) == expected


def test_invalid_array_elements_become_null_in_place(spark):
    expected = {
        '[{"a": 1, "a": 2}, null, {}]': [(2,), None, (None,)],
        r'["{\"a\": 1}", "\\", 7, [], {"a": "x"}, {"a": 3}]': [*[None] * 5, (3,)],
        "[]": [],
        **dict.fromkeys(['{"a": 1}', '[{"a": 1}', "[] []"]),
    }
    array_expr = json_text.parse_struct_array("text", "struct<a: int>")
    assert evaluate(spark, array_expr, expected) == expected


def test_get_object_fields_returns_json_types(spark):
    members = {
        "a": "{}",
        'b"': "true",
        "c": "",
        "d": {},
        "e": [],
        "f": False,
        "g": -1,
        "h": None,
    }
    (fields,) = evaluate(
        spark, json_text.get_object_fields("text"), [json.dumps(members)]
    ).values()
    expected_types = [*["string"] * 3, "object", "array", "boolean", "number", "null"]
    assert fields == list(zip(members, expected_types, strict=True))


def test_canonical_json_sorts_keys_and_preserves_nulls_and_unicode(spark):
    schema = "z timestamp_ntz, b array<struct<y:decimal(14,2),x:string>>, a struct<id:string>"
    row = (
        at("2024-03-10 02:30:00.9"),
        [{"y": Decimal("1.50"), "x": "Щи 🍜"}, None],
        None,
    )
    df = create_df(spark, schema, [row])
    assert df.select(json_text.to_canonical_json(df.schema)).first()[0] == (
        '{"a":null,"b":[{"x":"Щи 🍜","y":1.50},null],"z":"2024-03-10 02:30:00"}'
    )


def test_duplicate_payment_field_uses_last_value(sample):
    sample.event(
        '{"order_id": "first", "extra": {"k": 1, "k": 2}, ' + payload("last")[1:]
    )
    assert collect_sorted_rows(
        decode_payments(sample[BONUS_OUTBOX]), "order_key", "reason"
    ) == [("last", None)]


def test_invalid_payment_reports_first_rejection_reason(sample):
    sample.event(payload(lines=[line(price="x")])[:-1])
    sample.payment(lines=[line(cost=-1), line(quantity=None)])
    sample.payment(lines=[line(cost=-1)])
    decoded_df = decode_payments(sample[BONUS_OUTBOX]).orderBy(F.asc("event_id"))
    assert [row.reason for row in decoded_df.collect()] == [
        "not_object",
        "malformed",
        "negative",
    ]
