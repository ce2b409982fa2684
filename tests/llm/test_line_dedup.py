"""Test line dedup against a reference implementation, across partition and batch boundaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    MULTI_PARTITION_CONF,
    documents,
    create_docs_df,
)
from tests.support import settings, collect_sorted_rows
from tiffin.llm.line_dedup import LineDedupRule, dedup_lines, build_keep_bitmaps

SHARED_LINE = "This line is long enough to count as shared."


def reference_dedup_lines(
    texts: list[str], rule: LineDedupRule
) -> list[tuple[int, str]]:
    occurrences_by_key = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            key = line.encode().strip().lower().decode()
            occurrences_by_key[key].append(
                (-doc_id if rule.newest_first else doc_id, position)
            )
    dropped = {
        (abs(doc), position)
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= rule.min_length
        and len({doc for doc, _ in occurrences}) >= rule.min_documents
        for doc, position in occurrences
        if (
            doc != min(occurrences)[0]
            if rule.keep_repeats
            else (doc, position) != min(occurrences)
        )
    }
    return [
        (
            doc,
            "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if (doc, i) not in dropped
            ),
        )
        for doc, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(7, 5),
        LineDedupRule(0, 1, False, False),
        LineDedupRule(7, 3, keep_repeats=False),
    ],
    ids=["shared", "first_occurrence", "no_repeats"],
)
def test_matches_reference_across_partitions_and_batches(spark, no_broadcasts, rule):
    rng = random.Random(1)
    lines = (
        ["hot line"] * 40
        + [f"Line {n}" for n in range(80)]
        + ["", "É line!", "é line!"]
    )
    variants = [rng.choice([line, f" {line}\r", line.upper()]) for line in lines * 4]
    texts = ["\n".join(rng.sample(variants, rng.randrange(1, 16))) for _ in range(70)]
    with settings(spark, MULTI_PARTITION_CONF):
        actual = collect_sorted_rows(
            dedup_lines(documents(spark, texts), rule), "doc_id", "text"
        )
    assert actual == reference_dedup_lines(texts, rule)


def test_keep_bitmaps_are_run_length_encoded(spark):
    texts = [
        f"{SHARED_LINE}\n{SHARED_LINE}\nown\nown\nown\n{SHARED_LINE}\nown",
        f"own\n{SHARED_LINE}",
        *[SHARED_LINE] * 3,
    ]
    bitmaps = build_keep_bitmaps(documents(spark, texts))
    assert "text" not in bitmaps.columns
    run_lengths = dict(collect_sorted_rows(bitmaps, "doc_id", "keep_runs"))
    assert run_lengths == {0: [0, 2, 3, 1], 1: [1, 1], 2: [0, 1], 3: [0, 1]}


def test_length_counts_code_points(spark):
    texts = ["я" * 39 + "\n" + "🍜" * 40] * 5
    assert collect_sorted_rows(dedup_lines(documents(spark, texts)), "doc_id", "text")[
        0
    ] == (0, "я" * 39)


def test_edge_case_rows(spark):
    long_text = f"{SHARED_LINE}\nshort\n" * 50_000
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        *[(3, SHARED_LINE)] * 2,
        (None, SHARED_LINE),
    ]
    docs = create_docs_df(
        spark,
        [
            *rows,
            (4, SHARED_LINE),
            (5, SHARED_LINE),
            (6, f"{SHARED_LINE}\n{SHARED_LINE}"),
        ],
    )
    deduped_df = dedup_lines(docs, counts=True)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (None, SHARED_LINE, 1, 0),
        (0, None, 1, 0),
        (1, "", 1, 0),
        (2, "short\n" * 50_000, 100_001, 50_000),
        *((doc_id, "", 1, 1) for doc_id in (3, 3, 4, 5)),
        (6, f"{SHARED_LINE}\n{SHARED_LINE}", 2, 0),
    ]
    assert set(collect_sorted_rows(deduped_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_duplicate_rows_count_as_one_document(spark):
    assert build_keep_bitmaps(
        create_docs_df(spark, [(doc_id % 4, SHARED_LINE) for doc_id in range(9)])
    ).isEmpty()


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
