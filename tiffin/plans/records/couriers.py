"""Decode courier records. Each delivery service pull is a full snapshot of the couriers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.functions.json_text import string_value
from tiffin.operators.constraints import not_null, with_rejection_reason
from tiffin.operators.versions import last_per_key
from tiffin.sources.pages import explode_page_records, select_accepted_pages

LISTING_ORDER = ("page_offset", "record_no")
COURIER_RULES = not_null("courier_key", "courier_name")

# Variants preserve the JSON type, so numbers are not coerced into string keys or names.
_COURIER_SCHEMA = "struct<_id: variant, name: variant>"


def decode_couriers(
    pages: DataFrame, outcomes: DataFrame | None = None, with_text: bool = False
) -> DataFrame:
    """Decode and validate all records from complete pulls, limited to ``outcomes`` if given."""
    records = explode_page_records(
        select_accepted_pages(pages, outcomes), _COURIER_SCHEMA, with_text
    )
    couriers = records.selectExpr(
        "* EXCEPT (record)",
        f"{string_value('record._id')} AS courier_key",
        f"{string_value('record.name')} AS courier_name",
    )
    return with_rejection_reason(couriers, COURIER_RULES)


def latest_listings_per_pull(decoded: DataFrame) -> DataFrame:
    """Return the latest record for each courier in each pull."""
    keyed_records = decoded.filter("courier_key IS NOT NULL")
    return last_per_key(keyed_records, ["courier_key", "pulled_at"], LISTING_ORDER)
