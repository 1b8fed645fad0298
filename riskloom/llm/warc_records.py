"""Serialize and parse WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

RECORD_COLUMNS = (
    "page_id long, url string, record_type string, record_id string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long"
)


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe URL, with spaces and control characters percent-encoded."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or NO_URL
        )

    def record_id(self, digest: str, repeat: int = 0) -> str:
        """Return a deterministic ID, so a revisit can reference its response without a lookup."""
        name = f"{self.target} {self.page_id} {digest} {repeat}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(row: Mapping, date: str) -> bytes:
    """Serialize a row as a response record, or as a revisit record if it has an ``original``."""
    page = Page(row["page_id"], row["url"])
    digest = row["digest"]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http.format_map(row).encode() + BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": page.record_id(digest, row["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
    }
    if row["original"]:
        original = Page(**row["original"])
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    else:
        block += row["payload"]
    fields |= {
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return VERSION + header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records written by :func:`format_record` into dicts matching :data:`RECORD_COLUMNS`.

    A response's size and digest are computed from its payload. A revisit has no payload, so both
    are read from its headers. Raises ``ValueError`` if a record is truncated or corrupt.
    """
    while version := stream.readline():
        if version != VERSION:
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        is_valid = fields.get("WARC-Block-Digest") == _format_digest(
            hashlib.sha1(block).digest()
        )
        if not is_valid or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"Record {fields.get('WARC-Record-ID')} is damaged")
        http, _, payload = block.partition(BLANK_LINE)
        if fields["WARC-Type"] == "revisit":
            payload = None
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = base64.b32decode(
                fields["WARC-Payload-Digest"].removeprefix("sha1:")
            )
        else:
            size = len(payload)
            digest = hashlib.sha1(payload).digest()
        yield {
            "page_id": _int_or_none(fields.get("WARC-Page-ID")),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "payload": payload,
            "payload_bytes": size,
            "payload_digest": digest.hex(),
            "refers_to": _int_or_none(fields.get("WARC-Refers-To-Page-ID")),
        }


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _int_or_none(value: str | None) -> int | None:
    return None if value is None else int(value)
