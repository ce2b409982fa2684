"""Test near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, mutate_text, generate_text, create_docs_df
from tests.support import create_df, collect_sorted_rows, values
from tiffin.llm.minhash import (
    TensoredBanding,
    build_adjacency_matrix,
    build_shingle_sets,
)
from tiffin.llm.near_dedup import NearDuplicateDetector
from tiffin.llm.stars import merge_stars


def reference_shingle_set(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_clusters(texts: list[str], width: int) -> list[tuple]:
    shingle_sets, labels = [reference_shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if shingles and 100 * len(shingles & shingle_sets[j]) >= 80 * len(
                shingles | shingle_sets[j]
            ):
                merged = {labels[i], labels[j]}
                labels = [min(merged) if label in merged else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_duplicate_clusters(max_mutation_rate: float) -> list[str]:
    """Generate a large near-threshold cluster, a chain, exact duplicates and unrelated texts."""
    rng = random.Random(3)
    chain_words = generate_text(1, 400).split()
    texts = [
        mutate_text(generate_text(0, 120), rng.uniform(0, max_mutation_rate), seed)
        for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    texts += [generate_text(2, 30), generate_text(2, 30).upper()] * 10 + [
        generate_text(seed, 50) for seed in range(3, 30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "finder, rate",
    [
        (NearDuplicateDetector(), 0.05),
        (NearDuplicateDetector(shingle_words=2, block_documents=8), 0.14),
        (NearDuplicateDetector(block_documents=8, crowded_blocks=1), 0.05),
    ],
    ids=["whole_circles", "small_blocks", "all_thinned"],
)
def test_matches_brute_force(spark, no_broadcasts, finder, rate):
    texts = generate_duplicate_clusters(rate)
    expected = brute_force_clusters(texts, finder.shingle_words)
    assert collect_sorted_rows(finder.components(documents(spark, texts))) == expected


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    boilerplate = generate_text(9, 140)
    texts = [f"{boilerplate} {generate_text(seed, 60)}" for seed in range(100, 400)]
    texts += [f"{text} again" for text in texts[::30]]
    candidate_counts = []
    original_compare = NearDuplicateDetector._compare

    def compare_spy(detector, docs, tiled_df):
        candidate_counts.append(tiled_df.count())
        return original_compare(detector, docs, tiled_df)

    monkeypatch.setattr(NearDuplicateDetector, "_compare", compare_spy)
    components_df = NearDuplicateDetector(block_documents=4).components(
        documents(spark, texts)
    )
    assert collect_sorted_rows(components_df) == brute_force_clusters(texts, 5)
    assert sum(candidate_counts) < 2 * len(texts)


def test_similarity_threshold_is_inclusive():
    texts = pa.array(["a b c d e", "A  b\tc d\ne f", "a b c d e f g h"])
    assert build_adjacency_matrix(build_shingle_sets(texts, 2), 80)[0, 1:].tolist() == [
        True,
        False,
    ]


def test_half_key_collision_rate_matches_theory():
    banding = TensoredBanding()
    rng = np.random.default_rng(4)
    hashes = rng.integers(2**63, size=(4000, 100), dtype=np.uint64)
    collisions = (
        banding.half_keys(hashes[:, :90]) == banding.half_keys(hashes[:, 10:])
    ).sum(axis=1)
    collision_prob = 0.8**banding.rows
    assert collisions.mean() == pytest.approx(
        banding.collections * collision_prob, rel=0.02
    )
    assert collisions.var() == pytest.approx(
        banding.collections * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert collisions.min() >= 2 and banding.miss_probability(0.8) < 2e-6


def test_merge_stars_resolves_shuffled_chain_to_one_component(spark):
    nodes = random.Random(5).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(51, 50)] * 2
    merged_df = merge_stars(create_df(spark, "node bigint, root bigint", edges))
    assert collect_sorted_rows(merged_df) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(6, 150_000)
    blank_rows = [(0, None), (1, None), (2, ""), (3, " \n\t")]
    short_rows = [(4, "One"), *[(5, "one ")] * 2, (None, "one"), (6, "É"), (7, "é")]
    docs = create_docs_df(
        spark, [*blank_rows, *short_rows, (8, long_text), (9, f"{long_text} more")]
    )
    assert collect_sorted_rows(NearDuplicateDetector().components(docs)) == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in range(4)),
        *(
            (4, 1, 4, True),
            (5, 1, 4, False),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
        ),
        *((8, 149_996, 8, True), (9, 149_997, 8, False)),
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark, [generate_text(7, 60), generate_text(8, 60), generate_text(7, 61), None]
    )
    deduped_df = NearDuplicateDetector().keep_first(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        0,
        1,
        3,
    ]


def test_empty_input(spark):
    assert NearDuplicateDetector().components(documents(spark, [])).collect() == []
