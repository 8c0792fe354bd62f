"""Serialise and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1
_READ_BYTES = 1 << 14


def build_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise a header block, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def parse_header_block(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the headers after the first line, keyed by lowercase name, and the start offset of the content."""
    end = data.find(_BLANK_LINE, start)
    end = len(data) if end < 0 else end
    headers = (
        line.partition(":")
        for line in data[start:end].decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, end + len(
        _BLANK_LINE
    )


def build_compressed_record(headers: Mapping[str, object], content: bytes) -> bytes:
    header_block = build_header_block(
        "WARC/1.1", {**headers, "Content-Length": len(content)}
    )
    return zlib.compress(
        header_block + content + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's gzip member offset and length, headers and content. Raises if the file is corrupt."""
    for offset, length, data in _members(file):
        start = 0
        while start < len(data):
            headers, content_start = parse_header_block(data, start)
            end = content_start + int(headers.get("content-length", 0))
            if not data.startswith(b"WARC/", start) or not data.startswith(
                _BLANK_LINE, end
            ):
                raise ValueError(f"no valid WARC record at offset {offset}")
            yield offset, length, headers, data[content_start:end]
            start = end + len(_BLANK_LINE)


def _members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, pending = 0, b""
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or file.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
