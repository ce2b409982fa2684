"""Test WARC round trips and recovery from deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows, values
from tiffin.llm import warc
from tiffin.llm.warc_format import CorruptRange, Record, encode_record, scan_records

LARGE_HTML = "<p>" + "Щи 🍜 " * 20


def record(record_id: int, level: int | None, block: bytes | None = None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": "2024",
    }
    return encode_record(
        headers,
        generate_text(record_id, 40).encode() if block is None else block,
        level,
    )


def scan(data: bytes) -> tuple[list[int], list[CorruptRange]]:
    entries = list(scan_records(io.BytesIO(data)))
    ids = [
        int(entry.fields["warc-record-id"][5:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]
    return ids, [entry for entry in entries if isinstance(entry, CorruptRange)]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize(
    "level, damage, reason",
    [
        (6, lambda data: data[:-8] + b"\0\0\0\0" + data[-4:], "bad_gzip"),
        (6, lambda data: b"junk" + data[4:], "no_version_line"),
        (6, lambda data: gzip.compress(b"not a record"), "no_version_line"),
        (None, lambda data: data[:-20] + b"?" + data[-19:], "bad_digest"),
        (None, lambda data: data.replace(b"Length: 279", b"Length: 400"), "bad_length"),
        (
            None,
            lambda data: data.replace(b"Length: 279", b"Length: 99999999999"),
            "truncated",
        ),
        (None, lambda data: data.replace(b"Length: 279", b"Length: -1"), "bad_header"),
        (None, lambda data: data.replace(b"WARC-Date", b"Other"), "bad_header"),
        (None, lambda data: data[:25], "bad_header"),
    ],
)
def test_validation_failure_quarantines_exact_byte_range(level, damage, reason):
    first = record(0, level)
    corrupt = damage(record(1, level))
    assert scan(first + corrupt + record(2, level)) == (
        [0, 2],
        [CorruptRange(len(first), len(corrupt), reason)],
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.sampled_from([None, 1]),
    st.integers(0, 250),
    st.integers(0, 500),
    st.binary(max_size=40),
)
def test_corrupt_record_does_not_affect_other_records(level, start, length, inserted):
    records = [record(record_id, level) for record_id in range(4)]
    records[1] = records[1][:start] + inserted + records[1][start + length :]
    ids, gaps = scan(b"".join(records))
    assert [record_id for record_id in ids if record_id != 1] == [0, 2, 3]
    assert 1 in ids or sum(gap.length for gap in gaps) == len(records[1])


def test_reports_long_corrupt_range_and_truncated_last_record():
    junk = b"\x1f\x8b\x08 WARC/1.1\r\n" * 3 + bytes(16_340)
    truncated = record(1, 6)[:-3]
    ids, gaps = scan(junk + record(0, None) + truncated)
    assert ids == [0] and [gap.length for gap in gaps] == [len(junk), len(truncated)]
    assert gaps[1].reason == "truncated"


def test_ignores_records_nested_in_payload():
    assert scan(record(0, None, record(7, None) + record(8, 6))) == ([0], [])


def test_reads_archives_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    legacy_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:5>\r\nWARC-Date: 2009\r\n"
        b"Note: folded\r\n line\r\nWARC-Block-Digest: sha1:" + digest + b"\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert scan(gzip.compress(legacy_record + record(6, None))) == ([5, 6], [])


@pytest.mark.parametrize("level", [1, None], ids=["gzip", "plain"])
def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts, level):
    rows = [
        *(
            (page_id, "http://a.example/", LARGE_HTML)
            for page_id in (3, -1, -1, 2, None)
        ),
        *(
            (page_id, "http://b.example/é\r\nWARC-Type: x", "small")
            for page_id in (4, 5)
        ),
        (6, None, None),
        (7, "", ""),
        (8, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\0" * 300_000),
    ]
    archive_dir = str(tmp_path / "my archives")
    warc.write_archives(create_pages_df(spark, rows), archive_dir, gzip_level=level)
    scan_result = warc.read_archives(spark, archive_dir).stored()
    assert scan_result.gaps.isEmpty()
    assert values(
        scan_result.records.filter("record_type = 'revisit'"), "payload_bytes"
    ) == [0, 0]
    id_columns = {name: warc.parse_page_id(name) for name in ("record_id", "refers_to")}
    resolved_df = warc.resolve_revisits(scan_result.records).withColumns(id_columns)
    expected = [
        (page_id, html or "", -1 if page_id in (2, 3) else None)
        for page_id, _, html in rows
    ]
    actual = collect_sorted_rows(
        resolved_df, "record_id", "string(payload)", "refers_to"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_recovers_valid_records_and_reports_corrupt_ranges(spark, tmp_path):
    first, corrupt = record(0, 6), record(1, 6)[:40]
    (tmp_path / "a.warc.gz").write_bytes(first + corrupt + record(2, 6))
    (tmp_path / "b.warc").write_bytes(record(3, None))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    scan_result = warc.read_archives(spark, str(tmp_path)).stored()
    assert values(scan_result.records, "record_id") == ["<urn:0>", "<urn:2>", "<urn:3>"]
    gaps = collect_sorted_rows(
        scan_result.gaps, "substring_index(archive, '/', -1)", "offset", "gap_bytes"
    )
    assert gaps == [("a.warc.gz", len(first), len(corrupt))]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), f"{tmp_path}/new")
    assert warc.read_archives(spark, f"{tmp_path}/new").entries.collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, []), f"{tmp_path}/new")
