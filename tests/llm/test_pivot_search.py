"""Test pivot-based top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, values
from tiffin.llm.pivot_search import top_k

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def create_vectors_df(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        create_df(spark, f"vec_id bigint, vector array<{element_type}>", rows)
    )


def brute_force_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_matches_brute_force_across_blocks_with_ties_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (400, 4)) * rng.choice([1, 1, 1000, 2**28], (400, 1))
    vectors[::3] = vectors[0]
    df = create_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = top_k(df.filter("vec_id % 2 = 0"), df, k=7, pivots=6, block_rows=150)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, 2, 7
    )


def test_prunes_most_candidates_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 32))[rng.integers(30, size=3000)]
    points += rng.normal(scale=0.05, size=points.shape)
    vectors = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(int)
    df = create_vectors_df(spark, enumerate(vectors.tolist()))
    actual = collect_sorted_rows(
        top_k(df.filter("vec_id % 20 = 0"), df), *RESULT_COLUMNS, "n_scored"
    )
    assert [row[:4] for row in actual] == brute_force_top_k(vectors, 20, 5)
    assert np.mean([row[4] for row in actual]) < 0.1 * len(vectors)


def test_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        *[(0, [1.0, 0.5])] * 2,
        *[(1, [2.0, 1.0])] * 2,
        (2, [2.5]),
        (3, []),
        (4, [0, -1, 7]),
    ]
    df = create_vectors_df(spark, valid_rows + invalid_rows, "double")
    result_df = top_k(df.filter("vec_id IN (0, 5, 6, 7)"), df, k=9)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (0, 1, 1, 2.5),
        (0, 2, 2, 2.5),
        (0, 3, 3, 0),
        (0, 4, 4, -0.5),
    ]


def test_exclude_self_controls_self_matches(spark):
    df = create_vectors_df(spark, [(0, [0, 0])])
    assert top_k(df, df).collect() == []
    assert values(top_k(df, df, exclude_self=False), "vec_id") == [0]


def test_empty_queries_or_candidates(spark):
    df = create_vectors_df(spark, [(0, [1, 2])])
    empty_df = create_vectors_df(spark, [])
    assert top_k(df, empty_df).collect() == top_k(empty_df, df).collect() == []


def test_raises_on_score_overflow(spark):
    df = create_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df).collect()
