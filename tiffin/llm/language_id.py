"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent character n-grams (lengths 1 to 3, within words and including their
boundaries). Each document is assigned the language with the smallest out-of-place distance.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.arrays import iter_chunks, run_starts
from tiffin.llm.frames import select_id_and_text, exclude_documents
from tiffin.storage.scratch import checkpoint

UNDETERMINED = "und"
# Maximum number of language labels. With the profile size, this bounds the data sent to each task.
MAX_LANGUAGES = 500

# Each n-gram is packed into a long as three 21-bit code points. Shorter n-grams are right-padded.
_CODE_POINT_BITS = 21
_BOUNDARY = 0
_FILLER = (1 << _CODE_POINT_BITS) - 1
_COUNT_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles: ``ranks[g, l]`` is the rank of ``grams[g]`` in language ``l``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the closest language to a document's n-grams and its score (1 - normalised distance)."""
        if not len(ranked_ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        ngram_indices = np.minimum(
            self.grams.searchsorted(ranked_ngrams), len(self.grams) - 1
        )
        ranks = self.ranks[ngram_indices].T
        in_profile = (ranks >= 0) & (self.grams[ngram_indices] == ranked_ngrams)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(ngram_indices))), self.size
        ).sum(axis=1)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(ngram_indices)
        )


def fit_profiles(labelled_df: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, using each full ``text``.

    Rows with no language or no letters are ignored. Ties are broken by code point order.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts_df = texts_df.mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams_df = checkpoint(
        counts_df.select("lang", "gram", rank.alias("place")).filter(f"place <= {size}")
    )
    if top_ngrams_df.filter("place = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    table = top_ngrams_df.toArrow()
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = table["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full text.

    The text's ``doc_profile_size`` most frequent n-grams are compared with each profile. The score
    is 1 if all ranks match and 0 if the profile contains none of the n-grams. Ties are broken by
    language name.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    profiles. Null IDs and duplicate rows pass through, other columns are ignored, and empty input
    produces empty output.
    """
    classify = partial(_classify, profiles, min(doc_profile_size, profiles.size))
    return select_id_and_text(docs_df).mapInArrow(
        classify, "doc_id long, lang_pred string, score double"
    )


def keep_identified(
    docs_df: DataFrame, profiles: LanguageProfiles, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that are undetermined or score below ``min_score``, keeping rows with null IDs."""
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return exclude_documents(
        docs_df,
        checkpoint(
            identify_languages(docs_df, profiles)
            .filter(~is_identified)
            .select("doc_id")
        ),
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letter code points to themselves and all others to ``_BOUNDARY``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _BOUNDARY
    ).astype(np.int64)


def _totals(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts for each distinct n-gram. ``ngrams`` must be sorted."""
    starts = run_starts(ngrams)
    return ngrams[starts], np.add.reduceat(counts, starts)


def _count_ngrams(
    text: str | None, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a text and their counts.

    Only trigram occurrences need sorting; bigram and unigram counts are derived from their prefixes.
    """
    code_points = letter_table.take(
        np.frombuffer(f" {text or ''}  ".lower().encode("utf-32-le"), "<u4")
    )
    all_trigrams = np.sort(
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    starts = run_starts(all_trigrams)
    trigrams = all_trigrams[starts]
    trigram_counts = np.concatenate([starts[1:], [len(all_trigrams)]]) - starts
    bigrams, bigram_counts = _totals(trigrams | _FILLER, trigram_counts)
    unigrams, unigram_counts = _totals(
        bigrams | _FILLER << _CODE_POINT_BITS, bigram_counts
    )
    within_word = (
        np.concatenate(
            [
                unigrams >> 2 * _CODE_POINT_BITS,
                bigrams >> _CODE_POINT_BITS,
                trigrams >> _CODE_POINT_BITS & _FILLER,
            ]
        )
        != 0
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])[within_word]
    order = ngrams.argsort(kind="stable")
    return (
        ngrams[order],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[within_word][
            order
        ],
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for chunk in iter_chunks(batches, _COUNT_CHUNK_BYTES):
        texts_by_lang = defaultdict(list)
        for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _classify(
    profiles: LanguageProfiles, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for chunk in iter_chunks(batches):
        predictions = []
        for text in chunk["text"].to_pylist():
            ngrams, counts = _count_ngrams(text, letter_table)
            top_sort_keys = np.sort(-counts * len(ngrams) + np.arange(len(ngrams)))[
                :size
            ]
            predictions.append(
                profiles.closest(ngrams[top_sort_keys % max(len(ngrams), 1)])
            )
        languages, scores = map(list, zip(*predictions))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
        )
