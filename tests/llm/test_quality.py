"""Test the discriminant classifier against the textbook formula and on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    MULTI_PARTITION_CONF,
    documents,
    generate_text,
    create_docs_df,
)
from tests.support import create_df, settings, collect_sorted_rows
from tiffin.llm import quality, queries
from tiffin.llm.frames import read_table
from tiffin.llm.text_statistics import STATISTICS, compute_text_statistics


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


def test_computes_statistics_for_short_text(spark):
    texts = ["other text", "Buy now $$\nBuy now $$\nIt costs 12345.", None]
    stats_by_doc = dict(
        collect_sorted_rows(
            compute_text_statistics(documents(spark, texts).coalesce(1))
        )
    )
    raw_stats = [*np.expm1(stats_by_doc[1][:3]), *np.sin(stats_by_doc[1][3:]) ** 2]
    assert dict(zip(STATISTICS, raw_stats)) == pytest.approx(
        {
            "words": 9,
            "word_length": 29 / 9,
            "words_per_line": 3,
            "upper_case": 3 / 29,
            "digits": 5 / 29,
            "prose_marks": 1 / 29,
            "symbols": 4 / 29,
            "short_words": 7 / 9,
            "repeated_words": 3 / 9,
            "top_word": 2 / 9,
            "repeated_pairs": 2 / 8,
            "top_pair": 2 / 8,
            "repeated_lines": 1 / 3,
            "unfinished_lines": 2 / 3,
        }
    )
    assert stats_by_doc[2] == [0] * len(STATISTICS)


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(90) % 3 > 0
    scale = np.where(labels[:, None], [1, 2, 1], [3, 1, 1])
    features = rng.normal(size=(90, 3)) * scale + labels[:, None]
    stats_df = create_df(
        spark, "doc_id bigint, statistics array<double>", enumerate(features.tolist())
    )
    with settings(spark, MULTI_PARTITION_CONF):
        model = quality.fit(
            stats_df, create_labels_df(spark, enumerate(map(int, labels))), 0.2, 0.1
        )
    classes = [features[~labels], features[labels]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 90
    )
    weights = []
    for samples in classes:
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0))
        centered = features - samples.mean(0)
        sq_distance = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        weights.append(
            (len(samples) + 1)
            * np.exp(-sq_distance / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        score for _, score, _ in collect_sorted_rows(quality.score(stats_df, model))
    ]
    assert scores == pytest.approx(weights[1] / sum(weights), abs=1e-5)


def test_held_out_accuracy_in_both_classes(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scores_df = queries.quality_scores(spark, source).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, source, "labels"), "doc_id")
    pairs = collect_sorted_rows(labelled_df, "quality", "predicted")
    for label in (0, 1):
        predictions = [predicted for actual, predicted in pairs if actual == label]
        assert len(predictions) > 100 and predictions.count(label) >= 0.97 * len(
            predictions
        )


def test_scores_edge_case_rows(spark):
    long_text = f"{generate_text(1, 20)}.\n" * 20_000
    rows = [
        (None, "No id."),
        (0, None),
        (1, ""),
        *[(2, "A plain sentence.")] * 2,
        (3, long_text),
    ]
    stats_df = compute_text_statistics(create_docs_df(spark, rows))
    labels_df = create_labels_df(
        spark, [(0, 0), (2, 1), (2, 1), (3, None), (None, 1), (1, 7), (9, 0)]
    )
    scores = collect_sorted_rows(
        quality.score(stats_df, quality.fit(stats_df, labels_df))
    )
    assert [doc_id for doc_id, *_ in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert [predicted for *_, predicted in scores[1:5]] == [0, 0, 1, 1]


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    stats_df = compute_text_statistics(documents(spark, ["text"]))
    for labels, expected in (
        ([], (0, 0.5, 1)),
        ([(0, 0)], (0, pytest.approx(1 / 3), 0)),
    ):
        model = quality.fit(stats_df, create_labels_df(spark, labels))
        assert collect_sorted_rows(quality.score(stats_df, model)) == [expected]
    assert (
        quality.score(compute_text_statistics(documents(spark, [])), model).collect()
        == []
    )
