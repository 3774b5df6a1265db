"""Serialize and parse individual WARC 1.1 (ISO 28500) web archive records."""

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")


def base32_sha1(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def record_id(page_id: int, digest: str, date: str) -> str:
    """Return a deterministic record id, so any task can recompute it and retries write the same record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode whitespace and control characters in ``url``, or return a placeholder URN if it is missing."""
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def build_http_record(
    fields: Mapping[str, object],
    payload_bytes: int,
    payload: bytes,
    http_header: bytes | None = None,
) -> bytes:
    """Serialize a response as a WARC record. For a revisit, pass an empty ``payload`` and the original's length.

    ``http_header`` is the captured header, or empty for non-HTTP protocols. It defaults to a 200 OK HTML header.
    """
    http_header = (
        _HTTP_HEADER_TEMPLATE % payload_bytes if http_header is None else http_header
    )
    block = http_header + payload
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": (
            "application/http; msgtype=response"
            if http_header
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def parse(
    archive: bytes | Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield (WARC fields, HTTP header, payload) for each record in an uncompressed or gzipped archive.

    Field names are lowercased. The archive may be split into chunks at arbitrary offsets, and is read lazily.
    Raises ValueError if a record is malformed, is truncated or does not match its block digest.
    """
    stream = io.BufferedReader(
        _ChunkReader([archive] if isinstance(archive, bytes) else archive), 1 << 16
    )
    if stream.peek(1)[:1] == _GZIP_MAGIC[:1]:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version_line[:40]!r}")
        fields = _read_header_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        algorithm, _, expected = fields.get("warc-block-digest", "").partition(":")
        if len(block) != length or (
            algorithm == "sha1"
            and len(expected) == 32
            and expected.upper() != base32_sha1(block)
        ):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is damaged"
            )
        payload_offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            header_end = _END_OF_HTTP_HEADER.search(block)
            payload_offset = header_end.end() if header_end else length
        yield fields, block[:payload_offset], block[payload_offset:]


class _ChunkReader(io.RawIOBase):
    """A read-only file-like object over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._parts = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
