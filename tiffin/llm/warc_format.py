"""Encode and parse WARC 1.1 records (ISO 28500), recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Gzip magic bytes, the WARC version line, and the header fields required in every record.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}

_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(rb"([\w.-]+):([^\r\n]*)\r\n|[ \t]([^\r\n]*)\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 13
# Header lines longer than this are treated as corrupt.
_MAX_FIELD_BYTES = 1 << 24


class Record(NamedTuple):
    """A validated WARC record with lowercase field names."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation failure in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at the current offset."""


def encode_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Encode a record with its length and block digest, uncompressed or as its own gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def scan_records(file: BinaryIO) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a seekable file, loading one member at a time.

    After a validation failure, the search for the next gzip member or version line resumes one byte
    past the start of the corrupt record, so an incorrect length cannot skip subsequent records.
    """
    size = file.seek(0, io.SEEK_END)
    offset = 0
    corrupt_range = None
    while offset < size:
        try:
            items, end = _read_at(file, offset, size)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from items
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _read_at(
    file: BinaryIO, offset: int, size: int
) -> tuple[list[Record | CorruptRange], int]:
    """Parse the gzip member or plain record at ``offset``; return its items and end offset."""
    file.seek(offset)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_compressed:
        return [_read_uncompressed_record(file, offset, size)], file.tell()
    content, end = _inflate(file)
    items = list(scan_records(io.BytesIO(content)))
    # Gzip members do not support random access, so every item is reported at the member's offset.
    records = [
        item._replace(offset=offset) for item in items if isinstance(item, Record)
    ]
    corrupt_ranges = [
        CorruptRange(offset, end - offset, item.reason)
        for item in items
        if isinstance(item, CorruptRange)
    ]
    return records + corrupt_ranges[:1], end


def _inflate(file: BinaryIO) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
    return b"".join(chunks), file.tell() - len(decompressor.unused_data)


def _read_uncompressed_record(file: BinaryIO, offset: int, size: int) -> Record:
    if not _VERSION_LINE.fullmatch(file.read(_VERSION_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields = _read_fields(file)
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    start = file.tell()
    length = int(fields["content-length"])
    if start + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("truncated")
    # Check the record terminator first to avoid loading a block with an invalid length.
    file.seek(start + length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    file.seek(start)
    block = file.read(length)
    file.seek(len(_BLANK_LINE), io.SEEK_CUR)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, fields, block)


def _read_fields(file: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := file.readline(_MAX_FIELD_BYTES)) != b"\r\n":
        if not (match := _FIELD.fullmatch(line)) or not (match[1] or name):
            raise _CorruptRecordError("bad_header")
        if not match[1]:
            fields[name] += " " + match[3].decode(errors="replace").strip()
            continue
        name = match[1].decode().lower()
        # A duplicate mandatory field indicates a truncated header running into the next record's.
        if name in fields and name in _MANDATORY_FIELDS:
            raise _CorruptRecordError("bad_header")
        fields[name] = match[2].decode(errors="replace").strip()
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify the block against a hex or Base32 digest. Unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    """Return the first candidate record start at or after ``offset``, or the file size if none."""
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        if match := _RECORD_START.search(file.read(_READ_BYTES + _VERSION_BYTES)):
            return start + match.start()
    return size
