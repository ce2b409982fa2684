"""Write pages as deduplicated WARC archives, and read archives that may be corrupt.

Executors stream the files through PyArrow's file systems (shared disk, HDFS, S3, GCS), one archive
per task and one record at a time.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import iter_chunks
from tiffin.llm.frames import broadcast_if_small
from tiffin.llm.warc_format import CorruptRange, Record, encode_record, scan_records
from tiffin.operators.joins import lookup_join
from tiffin.storage.files import Location
from tiffin.storage.scratch import checkpoint

_PAGE_URN = "urn:page:"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "captured_at": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "gap_bytes": pa.int64(),
        "gap_reason": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest: the page with the
    smallest id becomes a response record and the rest become revisit records. ``gzip_level=None``
    disables compression. Files are renamed into place once complete, so tasks are safe to retry.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Payloads are never
    truncated. Duplicate rows are all written, a page without an id is always a response, and other
    columns are ignored. Empty input produces an empty folder.
    """
    fs, path = Location(pages.sparkSession, folder).hadoop()
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("text"))
    pages = pages.withColumn("digest", F.sha2("text", 256))
    revisits = broadcast_if_small(
        _find_revisits(pages, min_revisit_bytes), F.length("digest")
    )
    target_uri = fs.makeQualified(path).toUri().toASCIIString()
    write = partial(_write_partition, target_uri, captured_at, gzip_level)
    written_files = pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        write, "file string"
    )
    written_files.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class ArchiveScanResult:
    """The result of an archive scan. Every byte belongs to a record or a corrupt range (gap)."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. Revisit records have an empty payload."""
        return self.entries.where("gap_reason IS NULL").drop("gap_bytes", "gap_reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: the location, length and failed check of each skipped byte range."""
        skipped = self.entries.where("gap_reason IS NOT NULL")
        return skipped.select("archive", "offset", "gap_bytes", "gap_reason")

    def stored(self) -> ArchiveScanResult:
        """Checkpoint the entries so that ``records`` and ``gaps`` share a single scan."""
        return ArchiveScanResult(checkpoint(self.entries))


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = True
) -> ArchiveScanResult:
    """Scan the ``.warc`` and ``.warc.gz`` files under ``folder``, recovering from corruption.

    Validates gzip checksums, the version line, the header, the length and the block digest.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the bytes read. With
    ``payloads=False``, the payload itself is left null. Empty files and folders produce no rows.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.format("binaryFile").load(folder).select("_metadata.file_path")
    partitioned_files = files.repartitionByRange(
        max(len(files.inputFiles()), 1), "file_path"
    )
    return ArchiveScanResult(
        partitioned_files.mapInArrow(
            partial(_read_files, payloads), from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, or null if missing."""
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = responses.select(
        F.col("record_id").alias("refers_to"), *payload_columns
    )
    revisits = lookup_join(
        records.where(is_revisit).drop(*payload_columns), originals, ["refers_to"]
    )
    return records.where(~is_revisit).unionByName(revisits)


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids written by ``write_archives``; null for other ids."""
    return F.regexp_extract(record_id_col, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast(
        "long"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = pages.where(F.octet_length("text") >= min_bytes)
    digests = checkpoint(large_pages.select("page_id", "digest"))
    aggregations = F.min("page_id").alias("original"), F.count("*").alias("n")
    digest_stats = digests.groupBy("digest").agg(*aggregations)
    duplicates = lookup_join(
        digests, digest_stats.where("n > 1").drop("n"), ["digest"], "inner"
    )
    return checkpoint(duplicates.where("page_id > original").distinct())


def _write_partition(
    folder: str,
    captured_at: str,
    gzip_level: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for chunk in iter_chunks(batches) for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    name = f"part-{TaskContext.get().partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
    temp_path = f"{root}/.{uuid4().hex}.open"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_build_record(page, captured_at), gzip_level))
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"file": [name]})


def _build_record(page: dict, captured_at: str) -> tuple[dict[str, str], bytes]:
    """Build the WARC header fields and content block for a page."""

    def format_record_id(page_id: int | None) -> str:
        return (
            f"<{_PAGE_URN}{'' if page_id is None else page_id}:{page['digest'][:16]}>"
        )

    payload = page["text"].encode()
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": format_record_id(page["original"]),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    }
    return fields | revisit_fields, http_headers


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        fs, path = FileSystem.from_uri(archive)
        rows, buffered_bytes = [], 0
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for item in scan_records(file):
                rows.append(
                    {"archive": archive, "offset": item.offset}
                    | _build_entry(item, payloads)
                )
                buffered_bytes += 1024 + rows[-1].get("payload_bytes", 0)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _build_entry(item: Record | CorruptRange, payloads: bool) -> dict:
    if isinstance(item, CorruptRange):
        return {"gap_bytes": item.length, "gap_reason": item.reason}
    payload = item.payload
    return {
        "record_id": item.fields["warc-record-id"],
        "record_type": item.fields["warc-type"],
        "captured_at": item.fields["warc-date"],
        "url": item.fields.get("warc-target-uri"),
        "refers_to": item.fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if payloads else None,
    }
