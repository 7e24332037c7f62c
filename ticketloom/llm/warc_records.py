"""Serialise and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW = 31
_READ_BYTES = 1 << 13
# A header is rejected unless a blank line terminates it within this many bytes.
_MAX_HEADER_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(record_type: str, page_id: int | None, digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}/{page_id}/{digest}').urn}>"
    )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def format_record(page: Mapping, date: str, compress: bool) -> bytes:
    """Serialise a page as a response record, or as a revisit of ``original_id`` with the HTTP header but no payload."""
    payload = page["payload"]
    digest = payload_digest(page["payload"])
    is_revisit = page["is_revisit"]
    record_type = "revisit" if is_revisit else "response"
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_type, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id("response", page["original_id"], digest) if is_revisit else None
        ),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    record = _format_header("WARC/1.1", fields) + block + _BLANK_LINE
    return zlib.compress(record, 3, _GZIP_WINDOW) if compress else record


def parse_record(record: bytes) -> dict:
    """Parse a record's fields. Payload size and digest come from the headers for revisits and are otherwise computed."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    payload = body[: int(fields["content-length"])]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    is_revisit = fields.get("warc-type") == "revisit"
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int(_fields(http_header).get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
    }


def decompress_gzip_member(
    source: BinaryIO, offset: int, max_bytes: int | None = None
) -> tuple[bytes, int] | None:
    """Return the content (up to ``max_bytes``) and end offset of the gzip member at ``offset``, or None if invalid."""
    source.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        chunk = source.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk:
            return None
        if max_bytes is not None:
            del content[max_bytes:]
    return bytes(content), source.tell() - len(decompressor.unused_data)


def successor(source: BinaryIO, offset: int, size: int, compressed: bool) -> int | None:
    """Return the offset where the next record would start, or None if no complete record starts at ``offset``."""
    if compressed:
        member = decompress_gzip_member(source, offset, len(PLAIN_MAGIC))
        return member[1] if member and member[0] == PLAIN_MAGIC else None
    source.seek(offset)
    buffer = b""
    while (
        _BLANK_LINE not in buffer
        and len(buffer) < _MAX_HEADER_BYTES
        and (chunk := source.read(_READ_BYTES))
    ):
        buffer += chunk
    header, blank_line, _ = buffer.partition(_BLANK_LINE)
    length = _parse_int(_fields(header).get("content-length")) if blank_line else None
    if (
        length is None
        or length < 0
        or (end := offset + len(header) + length + 2 * len(_BLANK_LINE)) > size
    ):
        return None
    source.seek(end - len(_BLANK_LINE))
    return end if source.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def read_record(
    source: BinaryIO, offset: int, size: int, compressed: bool
) -> tuple[bytes, int]:
    """Return the record at ``offset`` and its end offset. ``offset`` must be a verified record boundary."""
    if compressed:
        return decompress_gzip_member(source, offset)
    end = successor(source, offset, size, compressed)
    source.seek(offset)
    return source.read(end - offset), end
