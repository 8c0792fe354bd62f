"""Read and write web pages as ``.warc.gz`` archives, streaming one record at a time on the executors."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_dt_interval,
    make_valid_utf8,
    nullif,
    regexp_extract,
    replace,
    sha2,
    struct,
    timestamp_seconds,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.llm.batches import BLOCK_BYTES
from barflow.llm.skew import salted_join
from barflow.llm.task_files import (
    commit_manifest,
    create_file,
    resolve_data_folder,
    open_file,
)
from barflow.llm.text import or_empty
from barflow.llm.warc_records import (
    build_compressed_record,
    build_header_block,
    parse_header_block,
    read_records,
)
from barflow.models.shards import ship_module_to_executors
from barflow.workspace import stage

ship_module_to_executors(__name__)

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:barflow:page:"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_SCHEMA = (
    "path string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_bytes bigint, payload_digest string, payload binary"
)
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under a new shared ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is stored as a response
    and the rest as revisits of it. Returns the manifest, with the ``path``, ``records`` and ``bytes`` of each archive.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL is stored as
    ``about:blank``; spaces and control characters in URLs are percent-encoded. A missing ``fetched_at`` defaults
    to 1970-01-01. Rows with a null id are always responses, and duplicate rows produce duplicate records.
    Invalid UTF-8 in a URL is replaced with U+FFFD. Other columns are ignored, and empty input produces no archives.
    """
    timestamp = coalesce(lit(fetched_at).cast("timestamp"), timestamp_seconds(lit(0)))
    rows = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        _format_utc_timestamp(timestamp).alias("date"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    eligible = rows.where(
        (F.length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    digests = stage(eligible.drop("payload"), "payload-digests")
    digest_groups = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url", "date")).alias("original"),
        F.max("page_id").alias("last"),
    )
    duplicate_groups = digest_groups.where(col("last") > col("original.page_id"))
    revisits = salted_join(
        digests.select("page_id", "digest"), duplicate_groups, "digest", "page_id"
    )
    revisits = revisits.where(col("page_id") > col("original.page_id")).select(
        "page_id", "digest", "original"
    )
    # Staging gives Spark the size of the revisits, so it shuffles the payloads only if there are too many to broadcast.
    records = rows.join(
        stage(revisits.distinct(), "revisits"), ["page_id", "digest"], "left"
    )
    data_folder = resolve_data_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        gzip_members = (
            _build_page_record(**page) for chunk in chunks for page in chunk.to_pylist()
        )
        for first_member in gzip_members:
            (path, file), record_count, bytes_written = (
                create_file(data_folder, ".warc.gz"),
                0,
                0,
            )
            with file:
                for member in itertools.chain([first_member], gzip_members):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + file.write(member),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [bytes_written]}
            )

    return commit_manifest(
        records.mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        ),
        folder,
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file under a folder that has no manifest, such as crawler output."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``path`` column, using one task per file.

    ``path``, ``offset`` and ``length`` locate a record. ``payload_bytes`` and ``payload_digest`` describe the full
    payload: they are computed for responses and read from the headers for revisits. ``page_id`` and
    ``refers_to`` are null in archives written by other tools. Set ``payloads`` to include response payloads.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, batch_bytes = [], 0
            with open_file(path) as file:
                for offset, length, headers, content in read_records(file):
                    if headers.get("warc-type") in ("response", "revisit"):
                        rows.append(
                            _parse_capture(headers, content, payloads)
                            | dict(path=path, offset=offset, length=length)
                        )
                    if (
                        batch_bytes := batch_bytes + length + len(content)
                    ) >= 4 * BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    records = paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_files, _RECORDS_SCHEMA
    )
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        "url",
        try_to_timestamp("date").alias("fetched_at"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "path",
        "offset",
        "length",
        *(["payload"] if payloads else []),
    )


def restore_pages(archives: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``fetched_at`` and ``html``. Unresolved revisits get null html."""
    records = stage(read_archives(archives, payloads=True), "records")
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    original_payloads = referenced.select("payload_digest", "payload").distinct()
    resolved_revisits = salted_join(
        revisits.drop("payload"), original_payloads, "payload_digest", "offset", "left"
    )
    html = col("payload").cast("string").alias("html")
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", "fetched_at", html
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 UTC with second precision, regardless of the session time zone."""
    utc_time = to_timestamp_ntz(lit("1970-01-01")) + make_dt_interval(
        secs=unix_seconds(timestamp)
    )
    return concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _make_record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"<{_PAGE_URN}{page_id}>"


def _escape_target_uri(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _build_page_record(
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return build_compressed_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return build_compressed_record(headers | revisit_headers, http_headers)


def _parse_capture(
    headers: dict[str, str], content: bytes, include_payload: bool
) -> dict[str, Any]:
    http_headers, payload_start = (
        parse_header_block(content) if content.startswith(b"HTTP/") else ({}, 0)
    )
    if headers["warc-type"] == "response":
        payload = content[payload_start:]
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        payload = None
        content_length = http_headers.get("content-length", "")
        algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
        size = int(content_length) if content_length.isdecimal() else None
        digest = value if algorithm == "sha256" else None
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if include_payload else None,
    }
