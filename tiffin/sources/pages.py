"""Parse the responses of a paginated JSON API into records.

A response is a row of ``page_id``, ``pulled_at``, ``page_offset`` and ``body``. Responses with the
same ``pulled_at`` form one pull of the full list, paginated by offset until a page is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_text import (
    array_length,
    parse_struct_array,
    parse_json_strict,
)
from tiffin.operators.joins import broadcast_if_few_rows, is_large, lookup_join
from tiffin.operators.rows import compute_once, explode_items
from tiffin.operators.versions import last_per_key


def page_sizes(pages: DataFrame) -> DataFrame:
    """Count the ``retries`` and the ``records`` in the latest response, per pull and offset.

    ``records`` is null if that response is not a JSON array. Response bodies are not shuffled.
    """
    with_counts = compute_once(pages, "records", array_length("body"))
    return with_counts.groupBy("pulled_at", "page_offset").agg(
        F.expr("count(*) - 1 AS retries"), F.expr("max_by(records, page_id) AS records")
    )


def outcomes_from_page_sizes(sizes: DataFrame) -> DataFrame:
    """Return each pull's ``end_offset``, where pagination stopped, and whether it ``failed``.

    Pagination stops at the first empty or malformed page; a malformed one fails the pull.
    ``end_offset`` is null if the pull has no such page.
    """
    stop_offset = "if(records > 0, NULL, page_offset)"
    return sizes.groupBy("pulled_at").agg(
        F.expr(f"min({stop_offset}) AS end_offset"),
        F.expr(f"coalesce(min_by(records IS NULL, {stop_offset}), false) AS failed"),
    )


def pull_outcomes(pages: DataFrame) -> DataFrame:
    return outcomes_from_page_sizes(page_sizes(pages))


def select_accepted_pages(
    pages: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Return the latest response for each offset before the end of a successful pull.

    Pass ``outcomes`` to reuse precomputed outcomes or to restrict the result to specific pulls.
    """
    outcomes = pull_outcomes(pages) if outcomes is None else outcomes
    successful = outcomes.filter("NOT failed").select("pulled_at", "end_offset")
    if is_large(pages):
        successful = broadcast_if_few_rows(
            successful, pages.select("pulled_at").distinct().count()
        )
    candidates = lookup_join(pages, successful, ["pulled_at"], "inner")
    in_range = candidates.filter("end_offset IS NULL OR page_offset < end_offset").drop(
        "end_offset"
    )
    return last_per_key(in_range, ["pulled_at", "page_offset"], ["page_id"])


def explode_page_records(
    pages: DataFrame, record_type: str, with_text: bool = False
) -> DataFrame:
    """Return one row per array element, with its ``record_no`` and, for objects, the ``record``.

    ``with_text`` adds the element's JSON ``text``, including any extra fields.
    """
    arrays = {"record": parse_struct_array("body", record_type)}
    if with_text:
        arrays["text"] = parse_json_strict("body", "array<string>")
    for name, expression in arrays.items():
        pages = compute_once(pages, name, expression)
    zipped = pages.withColumn("elements", F.arrays_zip(*arrays)).drop("body", *arrays)
    return explode_items(zipped, "elements", "record_no")
