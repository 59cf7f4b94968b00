"""Format and parse WARC 1.1 (ISO 28500) records: header fields, a blank line, a content block, two CRLFs."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_WRAPPER = 16 + zlib.MAX_WBITS

_RECORD_END = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_BYTES = 2**24
_COPY_CHUNK_BYTES = 2**20


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def parse_header(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line into a dict keyed by lowercased name."""
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Return a record's WARC header fields, HTTP header fields (if any) and payload."""
    header, rest = _HEADER_END_PATTERN.split(record, maxsplit=1)
    fields = parse_header(header)
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return fields, parse_header(http_header), b"".join(payload)


def _read_record_header(source: BinaryIO) -> bytes:
    """Read the next record's header, returning empty bytes at the end of the stream."""
    header = b""
    while line := source.readline(_MAX_HEADER_BYTES - len(header)):
        if line.strip():
            header += line
            if not header.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {header[:40]!r}")
        elif header:
            return header + line
    if header:
        raise ValueError("a record's head does not end")
    return header


def copy_as_gzip_members(
    source: BinaryIO, target: BinaryIO
) -> Iterator[tuple[dict[str, str], int, int]]:
    """Compress each record as a separate gzip member, and yield its fields, offset and length.

    Headers and content blocks are copied byte for byte. Blocks are streamed in chunks, so memory
    use is bounded regardless of record size.
    """
    while header := _read_record_header(source):
        fields = parse_header(header)
        offset = target.tell()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        compressor = zlib.compressobj(wbits=GZIP_WRAPPER)
        remaining_bytes = int(fields["content-length"])
        target.write(compressor.compress(header))
        while remaining_bytes:
            if not (chunk := source.read(min(remaining_bytes, _COPY_CHUNK_BYTES))):
                raise ValueError("a record is cut short")
            target.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        target.write(compressor.compress(_RECORD_END) + compressor.flush())
        yield fields, offset, target.tell() - offset
