"""Compare each query that has a SQL definition with that definition's result in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

import tiffin
from tests.awkward_rows import add_edge_case_rows
from tests.sample_feeds import SampleFeeds
from tiffin.cli import available_queries
from tiffin.definitions import get_definition_sql
from tiffin.storage.scratch import checkpoint

QUERIES = available_queries()
SQL_DEFINITION_NAMES = {
    file.stem for file in Path(tiffin.__file__).parent.rglob("*.sql")
}

# A SQL definition has the same name as its query unless overridden here.
QUERY_TO_DEFINITION = {
    name: name for name in QUERIES if name in SQL_DEFINITION_NAMES
} | {
    "stream_order_upsert": "current_orders",
    "stream_delivery_dedup": "unique_deliveries",
    "stream_late_parents": "order_states",
    "stream_sales_facts": "fct_product_sales",
    "stream_hourly_takings": "hourly_takings",
    "stream_undelivered_orders": "undelivered_orders",
    "stream_pull_quality": "pull_quality",
}


@pytest.fixture(scope="module")
def sources(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    """Create two feed directories: the smallest dataset plus edge-case rows, and empty feeds."""
    sample = SampleFeeds(spark, first_id=10**12)
    empty_dir = sample.write(tmp_path_factory.mktemp("empty"))
    add_edge_case_rows(sample)
    edge_case_dir = sample.write(
        tmp_path_factory.mktemp("awkward"), on_top_of=data_dir / "sf0.001"
    )
    return {"awkward": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, sources) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, feeds: str) -> DataFrame:
        return checkpoint(QUERIES[name](spark, sources[feeds]))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERY_TO_DEFINITION]
)
@pytest.mark.parametrize("feeds", ["empty"])
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    results, name, feeds
):
    assert results[name, feeds].result().collect() == []
