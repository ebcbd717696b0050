"""WARC 1.1 records (ISO 28500), each stored as a separate gzip member to allow random access."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

# Placeholder for pages without a URL, since WARC requires a target URI for every record.
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Capture:
    """A single fetch of a page. `date` uses the format `2024-05-01T12:00:00Z`."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The URL percent-encoded to visible ASCII, so it cannot break a header or index line."""
        return quote(self.url, safe=string.punctuation) if self.url else NO_URL

    def record_id(self, digest: str) -> str:
        name = f"{self.target} {self.date} {self.page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class Record:
    """A parsed record: its WARC `fields`, plus the `headers` and `body` of its HTTP response.

    Field and header names are lowercased. A revisit record has response headers but no body.
    """

    fields: Mapping[str, str]
    headers: Mapping[str, str]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        warc_header, _, rest = content.partition(_BLANK_LINE)
        fields = _parse_fields(warc_header)
        if not warc_header.startswith(b"WARC/") or len(rest) < int(
            fields["content-length"]
        ):
            raise ValueError("not a whole WARC record")
        http_header, _, body = rest[: int(fields["content-length"])].partition(
            _BLANK_LINE
        )
        return cls(fields, _parse_fields(http_header), body)

    @property
    def kind(self) -> str:
        return self.fields["warc-type"]

    def payload_summary(self) -> tuple[int | None, str]:
        """Return the payload size and digest, from the headers for a revisit or else the body."""
        if self.kind != "revisit":
            return len(self.body), payload_digest(self.body)
        size = self.headers.get("content-length", "")
        digest = self.fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return int(size) if size.isdecimal() else None, digest


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Encode a gzipped response record, or a revisit if given the payload's `original` capture."""
    digest = payload_digest(payload)
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", headers) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Page-ID": original.page_id,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), Record.parse(b"".join(parts))
        offset += length - len(buffer)


def _encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}
