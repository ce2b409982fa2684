"""Test rank-order language ID against a reference implementation and on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.support import documents, create_docs_df
from tests.support import create_df, collect_sorted_rows, values
from tiffin.llm import language_id, queries
from tiffin.llm.frames import read_table

SAMPLES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Kinder schauen zu.",
    "en": "The quick brown fox jumps over the lazy dog while the children are watching them.",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку, а дети на это смотрят.",
}


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def profiles(spark) -> language_id.LanguageProfiles:
    invalid_rows = [(None, "no label"), ("xx", None), ("yy", "123")]
    return language_id.fit_profiles(
        create_labelled_df(spark, [*SAMPLES.items(), *invalid_rows]), size=120
    )


def reference_top_ngrams(text: str, size: int) -> list[str]:
    words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != "\0")
    return sorted(
        counts, key=lambda ngram: (-counts[ngram], ngram.ljust(3, "\U0010ffff"))
    )[:size]


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        "The dog watches the fox.",
        "die Kinder und der Hund",
        "ДЕТИ и собака 42",
        "x",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile, distances = reference_top_ngrams(text, 30), {}
        for lang, sample in SAMPLES.items():
            lang_profile = reference_top_ngrams(sample, 120)
            rank_diffs = (
                abs(lang_profile.index(g) - rank) if g in lang_profile else 120
                for rank, g in enumerate(doc_profile)
            )
            distances[lang] = sum(rank_diffs) / (120 * len(doc_profile))
        best_lang = min(distances, key=distances.get)
        expected.append((doc_id, best_lang, pytest.approx(1 - distances[best_lang])))
    assert (
        collect_sorted_rows(
            language_id.identify_languages(documents(spark, texts), profiles, 30)
        )
        == expected
    )
    assert [lang for _, lang, _ in expected[:3]] == ["en", "de", "ru"]


def test_held_out_accuracy(spark, corpus):
    labelled_df = read_table(spark, corpus, "documents")
    held_out_df = (
        queries.document_languages(spark, corpus)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    is_correct = values(held_out_df, "lang = lang_pred AND score BETWEEN 0 AND 1")
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_edge_case_rows(spark, profiles):
    mostly_german = SAMPLES["en"] * 1000 + SAMPLES["de"] * 20_000
    rows = [
        (None, SAMPLES["ru"]),
        (0, None),
        (1, ""),
        (2, "12 ?! 🍜"),
        *[(3, mostly_german)] * 2,
    ]
    predictions_df = language_id.identify_languages(
        create_docs_df(spark, rows), profiles
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score > 0") == [
        (None, "ru", True),
        *((doc_id, "und", False) for doc_id in range(3)),
        *[(3, "de", True)] * 2,
    ]


def test_breaks_ties_alphabetically(spark):
    tied_profiles = language_id.fit_profiles(
        create_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    assert collect_sorted_rows(
        language_id.identify_languages(documents(spark, ["same"]), tied_profiles)
    ) == [(0, "a", 1)]


def test_drops_documents_with_unidentified_language(spark, profiles):
    docs = documents(spark, [SAMPLES["en"], "敏捷的棕色狐狸", None, "1234"])
    identified_df = language_id.keep_identified(docs, profiles)
    assert identified_df.columns == docs.columns and values(
        identified_df, "doc_id"
    ) == [0]


def test_empty_training_set_or_input(spark, profiles):
    empty_profiles = language_id.fit_profiles(create_labelled_df(spark, []))
    assert collect_sorted_rows(
        language_id.identify_languages(documents(spark, ["text"]), empty_profiles)
    ) == [(0, "und", 0)]
    assert (
        language_id.identify_languages(documents(spark, []), profiles).collect() == []
    )
