"""Test the pipeline end to end on a corpus that exercises every filter stage."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import create_arrow_table, collect_sorted_rows, values
from tiffin.llm.frames import read_table
from tiffin.storage.scratch import checkpoint

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, match string"
FOOTER = generate_text(1, 10)
ITEM = generate_text(2, 30)


def write_corpus(
    output_dir: Path, texts: list[tuple[int, str | None]], item: str = ITEM
) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None, "extra")
        for doc_id, text in texts
    ]
    pq.write_table(create_arrow_table(SCHEMA, rows), output_dir / "documents.parquet")
    items = create_arrow_table("item_id bigint, text string", [(0, item), (1, None)])
    pq.write_table(items, output_dir / "benchmark.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {0: None, 1: "", 2: "1234 5678", 4: "敏捷的棕色狐狸"}
    texts |= {10: FOOTER} | {
        doc_id: f"{generate_text(doc_id, 50)}\n{FOOTER}" for doc_id in range(11, 15)
    }
    texts |= {
        20: generate_text(20, 100),
        21: generate_text(20, 100),
        22: generate_text(20, 103),
    }
    texts |= {
        30: f"{generate_text(30, 80)} {ITEM} {generate_text(31, 80)}",
        41: generate_text(41, 30_000),
    }
    corpus_dir = write_corpus(tmp_path, [*texts.items(), (14, texts[14])])
    docs = read_table(spark, corpus_dir, "documents")
    expected_dtypes, remaining_ids = docs.dtypes, values(docs, "doc_id")
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, ({0, 1, 2, 4}, {10}, {21, 22}, {30}), strict=True
    ):
        docs = checkpoint(stage(spark, docs, corpus_dir))
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in dropped_ids
        ]
        assert (docs.dtypes, values(docs, "doc_id")) == (expected_dtypes, remaining_ids)
    assert set(values(docs, "n_chars = length(text) AND match = 'extra'")) == {True}
    texts |= {doc_id: generate_text(doc_id, 50) for doc_id in range(11, 14)}
    expected = [
        (doc_id, hashlib.sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in remaining_ids
    ]
    assert (
        collect_sorted_rows(
            tokenise(spark, docs, corpus_dir), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_item(
    spark, tmp_path
):
    item = f"{generate_text(3, 22)}\n{generate_text(4, 30)}\n{generate_text(5, 3)}"
    texts = [
        (doc_id, f"{generate_text(doc_id, 60)} {item} {generate_text(doc_id + 10, 60)}")
        for doc_id in range(11, 16)
    ]
    corpus_dir = write_corpus(tmp_path, [*texts, (31, generate_text(31, 200))], item)
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = checkpoint(stage(spark, docs, corpus_dir))
    assert values(docs, "doc_id") == [11, 12, 13, 14, 15, 31]
    assert values(docs.filter(docs.text.contains(generate_text(4, 30))), "doc_id") == [
        15
    ]
    for _, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, corpus_dir)
    assert values(docs, "doc_id") == [31]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
