"""Test retrieval against exhaustive BM25, and leak detection on synthetic benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_text,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, values
from tiffin.llm import decontamination, queries
from tiffin.llm.bm25 import K1, B, Bm25Index
from tiffin.llm.frames import read_table

QUESTION = (
    "Which river runs through the old town of Émerville before it reaches the sea?"
)
ITEMS = [
    (1, QUESTION, "The Ombre"),
    (2, generate_text(1, 150), generate_text(2, 20)),
    (3, "Why?", generate_text(3, 12)),
]
OVERLAP_COLUMNS = ("doc_id", "item_id", "question_overlap", "answer_overlap")


def create_items_df(spark, rows):
    schema = "item_id bigint, question string, answer string"
    return with_conflicting_columns(create_df(spark, schema, rows))


@pytest.mark.parametrize("threshold, block_size", [(0.3, 1), (0.45, 4), (0.6, 64)])
def test_wand_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(1)
    entries = [
        (rng.zipf(1.3, rng.integers(3, 30)) % 300).astype(np.uint64) for _ in range(150)
    ]
    query_terms = [
        set(rng.zipf(1.3, 50) % 300) | set(entries[n][: n % 25].tolist())
        for n in range(150)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry.tolist()))
    avg_length = np.mean(list(map(len, entries)))
    exact_scores = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        weights = {
            term: log(1 + (150 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry.tolist()).items()
        }
        for query, terms in enumerate(query_terms):
            exact_scores[query, entry_id] = sum(weights.get(t, 0) for t in terms) / sum(
                weights.values()
            )

    index = Bm25Index(entries, threshold, block_size)
    term_ids = (
        index.terms_of(np.array(list(terms), np.uint64)) for terms in query_terms
    )
    pairs = [
        (query, term)
        for query, terms in enumerate(term_ids)
        for term in terms
        if term >= 0
    ]
    actual = {
        (query, entry): score
        for query, entry, score in index.search(*np.array(pairs).T)
    }
    expected_pairs = {
        pair for pair, score in exact_scores.items() if score >= threshold
    }
    assert len(expected_pairs) > 100 and expected_pairs <= actual.keys()
    assert min(actual.values()) >= threshold - 1e-5
    assert actual == pytest.approx(
        {pair: exact_scores[pair] for pair in actual}, abs=1e-3
    )


def test_detects_item_at_every_offset(spark):
    texts = [
        f"{generate_text(9, offset)} {QUESTION} {generate_text(8, offset % 7)}"
        for offset in range(100)
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), create_items_df(spark, ITEMS)
    )
    assert collect_sorted_rows(leaks, *OVERLAP_COLUMNS, "bm25") == [
        (doc_id, 1, 1, 0, 1) for doc_id in range(100)
    ]


@pytest.mark.parametrize(
    "index_bytes", [10**6, 500], ids=["one_index", "three_indexes"]
)
def test_verifies_question_and_answer_overlap(spark, index_bytes):
    mutated_words = [
        "other" if i % 15 == 7 else word
        for i, word in enumerate(generate_text(1, 150).split())
    ]
    texts = [
        f"“{QUESTION.upper().replace(' ', '  |\n')}” — the ombre!",
        " ".join(mutated_words),
        f"{generate_text(4, 300)} {generate_text(2, 20)}",
        f"Why? {generate_text(3, 12)}",
        " ".join(sorted(QUESTION.split())),
        f"The Ombre is a river. {generate_text(1, 40)}",
    ]
    docs = documents(spark, texts)
    items = create_items_df(spark, ITEMS)
    assert collect_sorted_rows(
        decontamination.find_contamination(docs, items, index_bytes=index_bytes),
        *OVERLAP_COLUMNS,
    ) == [
        (0, 1, 1, 1),
        (1, 2, 14 / 15, 0),
        (2, 2, 0, 1),
        (3, 3, 1, 1),
        (5, 2, 40 / 150, 0),
    ]


def test_detects_long_verbatim_match_regardless_of_overlap_ratio(spark):
    words = generate_text(1, 150).split()
    texts = [" ".join(words[30:60]), " ".join([*words[30:42], "other", *words[42:54]])]
    leaks = decontamination.find_contamination(
        documents(spark, texts), create_items_df(spark, ITEMS)
    )
    assert collect_sorted_rows(leaks, *OVERLAP_COLUMNS) == [(0, 2, 30 / 150, 0)]


def reference_contains_item(
    text: str, question: str, answer: str, rule: decontamination.ContaminationRule
) -> bool:
    def find_match_offsets(words: list[str], n: int) -> list[int]:
        ngrams = (" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
        return [i for i, ngram in enumerate(ngrams) if f" {ngram} " in f" {text} "]

    n_matched = 0
    for words in (question.split(), answer.split()):
        n = min(rule.gram_words, len(words))
        n_covered = len(
            {start + i for start in find_match_offsets(words, n) for i in range(n)}
        )
        n_matched += n_covered if n_covered >= rule.min_overlap * len(words) else 0
    variants = (
        f"{question} {marker} {answer}".split() for marker in ("", "answer", "a")
    )
    return n_matched >= rule.min_words or any(
        find_match_offsets(words, rule.run_words) for words in variants
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"min_overlap": 0.2, "min_words": 3}, {"run_words": 4, "segment_words": 6}],
)
def test_partial_overlap_detection_matches_brute_force(spark, settings):
    rule = decontamination.ContaminationRule(**settings)
    rng = random.Random(1)
    sizes = [
        (28, 20),
        (90, 40),
        (4, 4),
        (10, 3),
        (3, 10),
        (7, 7),
        (2, 40),
        (16, 0),
        (9, 5),
    ]
    qa_pairs = [
        (generate_text(10 + n, q), generate_text(30 + n, a))
        for n, (q, a) in enumerate(sizes)
    ]
    qa_pairs += [
        (
            f"{generate_text(50, 13)} {generate_text(60 + n, 20)}",
            generate_text(70 + n, 2),
        )
        for n in range(4)
    ]
    qa_pairs += [(" ".join([generate_text(51, 2)] * 8 + [generate_text(52, 20)]), "")]
    texts = []
    for question, answer in qa_pairs:
        for marker, size in (
            ("", 8),
            ("", 12),
            ("", 13),
            ("answer", 13),
            ("", 20),
            ("a", 30),
        ):
            words = f"{question} {marker} {answer}".split()
            texts += [" ".join(words[i : i + size]) for i in range(len(words) - 3)]
        for _ in range(10):
            qa_words = (question.split(), answer.split())
            chunks = [
                " ".join(part[i : i + 5])
                for part in qa_words
                for i in range(0, len(part), 5)
            ]
            texts.append(
                f" {generate_text(99, 70)} ".join(
                    rng.sample(chunks, len(chunks) // 2 + 1)
                )
            )
    items = [(item_id, *pair) for item_id, pair in enumerate(qa_pairs)]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if reference_contains_item(text, question, answer, rule)
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), create_items_df(spark, items), rule
    )
    assert (
        len(expected) > 1000
        and collect_sorted_rows(leaks, "doc_id", "item_id") == expected
    )


def test_short_items_require_full_match(spark):
    # The benchmark items and the texts containing them are synthetic.
    question = "Who wrote Pride and Prejudice?"
    items = [(1, question, "Jane Austen"), (2, "Largest moon?", "Ganymede")]
    items += [(3, "Name the three longest rivers.", None), (4, "Say hello.", None)]
    texts = [
        f"{generate_text(1, 50)} {question} Jane Austen {generate_text(2, 50)}",
        f"Q: {question}\nAnswer: Jane Austen",
        "Quiz. Largest moon? A: Ganymede. Name the three longest rivers.",
        "Say hello!",
        question,
        "Jane Austen",
        f"{question} {generate_text(1, 50)} Jane Austen",
        "They came to say hello and to name the three longest bridges.",
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), create_items_df(spark, items)
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 4),
    ]


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The benchmark items and the texts containing them are synthetic.
    items = [(1, "哪一条河流经过这座古城之后流入大海？", "青河")]
    items += [(2, "このまちをながれるかわは？", "オンブル")]
    texts = ["老师问哪一条河流经过这座古城之后流入大海答案是青河"]
    texts += ["Q1このまちをながれるかわはオンブルです", "青河很美"]
    leaks = decontamination.find_contamination(
        documents(spark, texts), create_items_df(spark, items)
    )
    assert collect_sorted_rows(leaks, *OVERLAP_COLUMNS) == [(0, 1, 1, 1), (1, 2, 1, 1)]


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["Is it? Say.\nAnswer: No. Never.", "Is it? No. Never.", "It is. So. True."]
    texts += ["One.", None]
    items = decontamination.split_items(
        create_df(spark, "item_id int, text string", enumerate(texts))
    )
    assert collect_sorted_rows(items) == [
        (0, "Is it? Say.", " No. Never."),
        (1, "Is it?", "No. Never."),
        (2, "It is. So.", "True."),
        (3, "One.", None),
        (4, None, None),
    ]


def test_edge_case_rows(spark, no_broadcasts):
    items = create_items_df(
        spark, [*[(1, QUESTION, None)] * 2, (2, None, None), (3, "", "Yes")]
    )
    long_text = f"{generate_text(5, 200_000)} {QUESTION}"
    docs = create_docs_df(
        spark, [(None, "Yes"), (0, None), (1, ""), *[(2, QUESTION)] * 2, (3, long_text)]
    )
    flagged_df = decontamination.flag_documents(docs, items)
    assert collect_sorted_rows(
        flagged_df, *OVERLAP_COLUMNS, "contaminated", "n_items"
    ) == [
        *((doc_id, None, None, None, False, 0) for doc_id in (None, 0, 1)),
        *((doc_id, 1, 1, None, True, 1) for doc_id in (2, 2, 3)),
    ]
    clean_df = decontamination.decontaminate(docs, items)
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [
        None,
        0,
        1,
    ]


def test_empty_documents_or_items(spark):
    for texts, items in (([], ITEMS), ([QUESTION], [])):
        assert decontamination.find_contamination(
            documents(spark, texts), create_items_df(spark, items)
        ).isEmpty()


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalise, values(read_table(spark, corpus, "benchmark"), "text")))
    docs = collect_sorted_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    expected_ids = [
        doc_id for doc_id, text in docs if any(map(normalise(text).__contains__, items))
    ]
    flagged_ids = values(
        queries.benchmark_leaks(spark, corpus).filter("contaminated"), "doc_id"
    )
    assert expected_ids and flagged_ids == expected_ids
