"""Serialize and parse WARC 1.1 records. Each is compressed as a separate gzip member so it can be read by offset."""

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension fields that store ids from the page table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16


def _record_id(*key_parts: object) -> str:
    """Return an id that is stable across task attempts, so a revisit can reference another task's response."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_header_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are not allowed in a header."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else "about:blank"


def _fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: holdfast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit record without it if `original` is set."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["digest"], date
            ),
            "WARC-Refers-To-Target-URI": _encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    return _serialize_record(
        fields, http_header + _BLANK_LINE + (b"" if original else page["payload"])
    )


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. For a revisit, the size and digest describe the referenced payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None

    @classmethod
    def parse(cls, record: bytes) -> "Record":
        """Parse an uncompressed record. Raise `ValueError` if it is truncated or fails its SHA-256 payload check."""
        header, _, body = record.partition(_BLANK_LINE)
        fields = _fields(header)
        length = _parse_int(fields.get("content-length"))
        if (
            not header.startswith(b"WARC/")
            or length is None
            or body[length:] != _BLANK_LINE
        ):
            raise ValueError(f"Not one whole WARC record: {header[:200]!r}")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header, _, payload = (
            body[:length].partition(_BLANK_LINE)
            if is_http
            else (b"", b"", body[:length])
        )

        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        if fields["warc-type"] == "revisit":
            size = _parse_int(_fields(http_header).get("content-length"))
            payload = None
        else:
            size = len(payload)
            computed_digest = hashlib.sha256(payload).hexdigest()
            if (
                algorithm == "sha256"
                and len(digest) == len(computed_digest)
                and digest.lower() != computed_digest
            ):
                raise ValueError(
                    f"The payload of {fields.get('warc-record-id')} does not match its digest."
                )
            digest = digest or computed_digest
        page_id, refers_to = (
            _parse_int(fields.get(name.lower()))
            for name in (PAGE_ID, REFERS_TO_PAGE_ID)
        )
        url = fields.get("warc-target-uri")
        return cls(
            page_id, url, fields["warc-type"], refers_to, size, digest or None, payload
        )


def compress(record: bytes, level: int) -> bytes:
    """Compress a record as a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def decompress(member: bytes) -> bytes:
    """Decompress a single gzip member."""
    return zlib.decompress(member, _GZIP_WBITS)


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, keeping only one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        consumed = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(pending))
            consumed = consumed + len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, consumed, b"".join(chunks)
        offset += consumed
