"""Compare corpus queries with their SQL definitions, where one exists."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, create_feed_database
from tiffin.definitions import get_definition_sql
from tiffin.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.archived_pages,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_sql_definition(spark, corpus, query):
    assert_matches_sql(
        query(spark, corpus),
        create_feed_database(corpus),
        get_definition_sql(query.__name__),
    )
