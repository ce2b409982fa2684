"""Exact top-k inner-product search with pivot-based pruning (LAESA; Mico, Oncina and Vidal 1994).

Each vector's distances to a set of pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance, and because
``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` it also gives an upper bound on their score. Candidates are
scored in descending order of that bound until it falls below the k-th best score.

Queries and candidates are partitioned into blocks, and each task searches one pair of blocks, so
neither side has to fit in memory. Pruning depends on the data: it skips nearly all candidates for
clustered data and almost none for uniform high-dimensional data. The result is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tiffin.llm.arrays import matrix_to_list_array, list_array_to_matrix
from tiffin.storage.scratch import checkpoint

# Bounds are computed in float32, so relax them by a margin well above its rounding error.
_PRUNING_TOLERANCE = 1e-5
_INITIAL_STEP_SIZE = 32


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 4096,
    exclude_self: bool = True,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Integer vectors produce
    exact long scores, or an error if those could overflow. ``n_scored`` is the number of candidates
    scored for the query. Pivots are selected from at most ``pivot_sample`` candidates, which only
    affects performance. If ``exclude_self`` is set, a query skips the candidate with the same id.

    Ties are broken by smallest id. Rows with a null id, a null vector, or a null or non-finite
    component are ignored. Duplicate ids keep the lexicographically smallest vector. Short and empty
    vectors are zero-padded. If there are fewer than ``k`` candidates, all are returned; if there
    are none, the result is empty.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivot_vectors = _select_pivots(
        list_array_to_matrix(sample["vector"]).astype(float), pivots
    )
    queries, candidates = _build_pivot_table(
        queries, pivot_vectors
    ), _build_pivot_table(candidates, pivot_vectors)

    n_query_blocks, n_candidate_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    query_blocks = queries.withColumns(
        {
            "across": _block_id(n_query_blocks),
            "down": _explode_block_ids(n_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "across": _explode_block_ids(n_query_blocks),
            "down": _block_id(n_candidate_blocks),
        }
    )
    # Block pairs are small but compute-heavy, so AQE must not coalesce their partitions by size.
    partitioned = [
        df.repartition(n_query_blocks * n_candidate_blocks, "across", "down")
        for df in (query_blocks, candidate_blocks)
    ]
    cogrouped = (
        partitioned[0]
        .groupBy("across", "down")
        .cogroup(partitioned[1].groupBy("across", "down"))
    )
    block_results = cogrouped.applyInArrow(
        lambda left, right: _search_block(left, right, k, exclude_self),
        f"query_id long, vec_id long, score {numeric_type}, n_scored long",
    )
    query_window = Window.partitionBy("query_id")
    rank = (
        F.row_number()
        .over(query_window.orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    n_scored = F.sum("n_scored").over(query_window).alias("n_scored")
    return block_results.select("query_id", rank, "vec_id", "score", n_scored).filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{numeric_type}>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & all_finite(F.col("vector")))


def all_finite(vector: Column) -> Column:
    """Check that a vector has no null, infinite or NaN components."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal from the origin, whose distances are the norms."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _build_pivot_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    deduplicated = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    schema = f"{deduplicated.schema.toDDL()}, distances array<double>"
    return checkpoint(deduplicated.mapInArrow(partial(_add_distances, pivots), schema))


def _add_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = list_array_to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
        )
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots]
        )
        yield batch.append_column("distances", matrix_to_list_array(distances))


class _CandidateBlock:
    """A block of candidate vectors and their pivot distances."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = list_array_to_matrix(rows["vector"])
        distances = list_array_to_matrix(rows["distances"], 1)
        self.norms = distances[:, 0].copy()
        self.farthest = distances.max(initial=0)
        self.unit = self.farthest or 1.0
        self.table = np.ascontiguousarray(distances.T / self.unit, np.float32)

    def ceilings(self, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score, given a query's pivot distances."""
        diffs = (
            self.table
            - np.minimum(distances / self.unit, 1e30).astype(np.float32)[:, None]
        )
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(float) * self.unit
        margin = _PRUNING_TOLERANCE * (self.farthest + distances.max()) ** 2
        return (distances[0] ** 2 + self.norms**2 - lower_bounds**2) / 2 + margin

    def search(
        self, vector: np.ndarray, distances: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores, and the number of candidates scored."""
        if (
            vector.dtype.kind == "i"
            and distances[0] * self.norms.max(initial=0) >= 2.0**63
        ):
            raise OverflowError(
                "Inner products of these vectors may not fit into 64 bits"
            )
        upper_bounds = self.ceilings(distances)
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != excluded_id]
        ids = self.ids[:0]
        scores = vector[:0]
        n_scored = 0
        while n_scored < len(order) and (
            len(ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            batch_indices = order[n_scored : 2 * n_scored + _INITIAL_STEP_SIZE]
            batch_scores = np.einsum(
                "ij,j->i", self.vectors.take(batch_indices, axis=0), vector
            )
            eligible = batch_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self.ids[batch_indices[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            n_scored = n_scored + len(batch_indices)
        return ids, scores, n_scored


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    block, rows = _CandidateBlock(candidates), []
    n_dims = block.vectors.shape[1]
    vectors = list_array_to_matrix(queries["vector"], n_dims)[:, :n_dims]
    pivot_distances = list_array_to_matrix(queries["distances"])
    for query_id, vector, distances in zip(
        queries["vec_id"].to_pylist(), vectors, pivot_distances
    ):
        ids, scores, n_scored = block.search(
            vector, distances, k, query_id if exclude_self else None
        )
        for vec_id, score in zip(ids.tolist(), scores.tolist()):
            rows.append(
                dict(query_id=query_id, vec_id=vec_id, score=score, n_scored=n_scored)
            )
            n_scored = 0
    long_type = pa.int64()
    score_type = candidates["vector"].type.value_type
    schema = pa.schema(
        {
            "query_id": long_type,
            "vec_id": long_type,
            "score": score_type,
            "n_scored": long_type,
        }
    )
    return pa.Table.from_pylist(rows, schema)
