"""Test the BPE encoder against tiktoken and check that round trips are lossless."""

from __future__ import annotations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_docs_df
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import bpe, queries
from tiffin.llm.byte_merges import merge_bytes
from tiffin.llm.frames import read_table
from tiffin.llm.perfect_hash import PerfectHash

EDGE_CASE_TEXTS = [
    "It's they'LL   we've\n\n  done\t 1234567 times…  ",
    "Щи 🍜 中文 العربية é ²½ \0 <|endoftext|>",
    "a\x1c\x1d b \x85\xa0 ​﻿　 c",
    "a" * 20_001 + " " * 5000 + "ab" * 9000,
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.vocabulary()


@pytest.fixture(scope="module")
def ranks(vocabulary) -> dict[bytes, int]:
    return {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.binary(max_size=20), min_size=1))
def test_hash_is_perfect_and_minimal(keys):
    keys = pa.array(list(keys))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_whole_token_lookup_matches_only_vocabulary_tokens(vocabulary):
    assert vocabulary.whole_ids(vocabulary.tokens).tolist() == list(
        range(len(vocabulary.tokens))
    )
    assert vocabulary.whole_ids(pa.array([b" the\0", b"zqzqzqzq"])).tolist() == [-1, -1]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text("aeinrstéщи中", min_size=1, max_size=60))
def test_heap_merge_matches_tiktoken(ranks, library, word):
    if word.encode() not in ranks:
        assert merge_bytes(word.encode(), ranks) == library.encode_ordinary(word)


@settings(deadline=None, database=None, derandomize=True, max_examples=100)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 70)),
        max_size=20,
    ),
)
def test_merges_match_tiktoken_for_arbitrary_ranks_and_lengths(tokens, word_specs):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: 2 * i for i, token in enumerate(token_bytes)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    words = [(pattern * length)[:length] for pattern, length in word_specs]
    ids, sizes = bpe.Vocabulary.from_ranks(ranks).encode_pieces(
        pa.array(words, pa.binary())
    )
    expected = list(map(reference.encode_ordinary, words))
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        *[(2, "twice")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    decoded = bpe.decode(
        bpe.encode(create_docs_df(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(decoded, "doc_id", "token_ids", "string(decoded)")
        == expected
    )


def test_corpus_encoding_matches_tiktoken(spark, corpus, library):
    texts = collect_sorted_rows(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    rows = [
        (doc_id, ",".join(map(str, library.encode_ordinary(text))), text)
        for doc_id, text in texts
    ]
    expected = create_df(
        spark, "doc_id bigint, ids string, text string", rows
    ).selectExpr("doc_id", "size(split(ids, ','))", "sha2(ids, 256)", "sha2(text, 256)")
    assert collect_sorted_rows(
        queries.token_round_trip(spark, corpus)
    ) == collect_sorted_rows(expected)


def test_decode_handles_invalid_ids_and_partial_utf8(spark, vocabulary, ranks):
    token_id_lists = [None, [1, None], [-1], [10**6], [], [ranks[b"\xd0"]]]
    encoded = create_df(
        spark, "doc_id bigint, token_ids array<int>", enumerate(token_id_lists)
    )
    decoded = collect_sorted_rows(bpe.decode(encoded, vocabulary), "doc_id", "decoded")
    assert decoded == list(enumerate([None, None, None, None, b"", b"\xd0"]))


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})
