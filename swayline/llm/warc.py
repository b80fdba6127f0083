"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, which allows random access by offset from an index.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder, scratch_scope
from swayline.llm.batches import Columns, map_batches, map_texts
from swayline.operators.lookup import LookupTable

RECORDS_PER_ARCHIVE = 10_000
CAPTURE_SCHEMA = (
    "page_id long, url string, captured_at timestamp_ntz, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, archive string, offset long, length long"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
_CAPTURES_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    target: Folder,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row (page_id, url, html) to `*.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest
    page_id becomes a response record and the others become revisit records that refer to it. Rows
    tied for that id are all responses. A row with a null id becomes a revisit only if a duplicate
    with a non-null id exists.

    A null html is written as an empty payload, and a null url as `about:blank`. Characters that are
    invalid in a URI are percent-encoded. Missing `time_column` values default to the write time.
    """
    captured_at = (
        F.col(time_column) if time_column else F.lit(None).cast("timestamp_ntz")
    )
    page_id = F.col("page_id").cast("long").alias("page_id")
    page = F.struct(page_id, captured_at.alias("captured_at"), "url")
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        page.alias("page"), html.alias("text"), F.sha1(html).alias("sha1")
    )
    original = F.min(F.when(F.isnotnull("page.page_id"), F.col("page"))).alias(
        "original"
    )
    eligible = hashed.filter(F.octet_length("text") >= min_revisit_bytes)
    duplicates = (
        eligible.groupBy("sha1")
        .agg(original, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    with scratch_scope(), target.publishing() as staging:
        joined = (
            LookupTable(duplicates, ["sha1"])
            .join_in_one_pass(hashed, "left")
            .drop("sha1")
        )
        members = map_texts(
            joined, partial(_build_gzip_members, now=datetime.now(UTC)), "member binary"
        )
        # Spark's text writer commits the files. The NUL separator restores each member's last byte.
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            staging.path, "none", "\0"
        )
        for name in staging.names():
            (staging / name).move_to(staging / f"{name.removesuffix('.txt')}.warc.gz")


def load_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the name and bytes of each archive in a folder. Each is read fully into task memory."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files.select(F.col("_metadata.file_name").alias("archive"), "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's response and revisit records, as `CAPTURE_SCHEMA` plus a payload column."""

    def parse_batch(files: pa.RecordBatch) -> Iterator[Columns]:
        for name, content in zip(files["archive"].to_pylist(), files["content"]):
            captures = parse_captures(name, content.as_buffer())
            while batch := list(islice(captures, _CAPTURES_PER_BATCH)):
                yield {
                    column: [capture[column] for capture in batch]
                    for column in batch[0]
                }

    return map_batches(
        load_archive_files(spark, path),
        parse_batch,
        f"{CAPTURE_SCHEMA}, payload binary",
    )


def parse_captures(archive: str, content: bytes | pa.Buffer) -> Iterator[dict]:
    """Parse one archive, raising ValueError on truncation or a payload digest mismatch.

    Revisit records have no payload, but report the size and digest of the original payload.
    """
    for offset, length, record in _iter_gzip_members(archive, memoryview(content)):
        warc_headers, body = _split_header(record)
        if (record_type := warc_headers.get("warc-type")) not in (
            "response",
            "revisit",
        ):
            continue
        http_headers, payload = _split_header(
            body[: int(warc_headers["content-length"])]
        )
        algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(
            ":"
        )
        if record_type == "response":
            expected_digest = digest
            digest = _digest(payload)
            size = len(payload)
            if algorithm == "sha1" and expected_digest != digest:
                raise ValueError(
                    f"{archive}: the payload at {offset} doesn't match its digest"
                )
        else:
            payload = None
            size = _get_int_field(http_headers, "content-length")
        yield {
            "page_id": _get_int_field(warc_headers, "page-id"),
            "url": warc_headers["warc-target-uri"],
            "captured_at": _to_naive_utc(
                datetime.fromisoformat(warc_headers["warc-date"])
            ),
            "record_type": record_type,
            "payload_bytes": size,
            "payload_digest": digest,
            "refers_to": _get_int_field(warc_headers, "refers-to-page-id"),
            "archive": archive,
            "offset": offset,
            "length": length,
            "payload": payload,
        }


def _build_gzip_members(rows: pa.RecordBatch, now: datetime) -> Columns:
    """Gzip each record and strip the trailing zero byte (the high byte of the gzip size field)."""
    members = []
    for page, original, html in zip(rows["page"], rows["original"], rows["text"]):
        record = _serialize_record(
            page.as_py(), original.as_py(), html.as_buffer().to_pybytes(), now
        )
        member = zlib.compress(record, wbits=_GZIP_WBITS)
        if member[-1]:
            member += zlib.compress(b"", wbits=_GZIP_WBITS)
        members.append(member[:-1])
    return {"member": members}


def _serialize_record(
    page: dict, original: dict | None, payload: bytes, now: datetime
) -> bytes:
    digest = _digest(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    record_id, uri, date = _record_identity(page, digest, now)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        names = "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        warc_headers |= dict(zip(names, _record_identity(original, digest, now)))
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _record_identity(page: dict, digest: str, now: datetime) -> tuple[str, str, str]:
    """Return a record's id, URI and date. The id is deterministic, so revisits can recompute it."""
    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    date = f"{_to_naive_utc(page['captured_at'] or now).isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {date} {page['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", uri, date


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _iter_gzip_members(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed data of each gzip member."""
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := content[end : end + _READ_BYTES]):
                raise ValueError(f"{archive} ends within the record at {start}")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
