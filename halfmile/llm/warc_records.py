"""Serialize captured pages to individual WARC 1.1 records (ISO 28500) and parse them back into rows."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def serialize_record(
    page: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    """Serialize a page (`page_id`, `url`, `payload`) as a response record, or as a revisit of `original` if given.

    Every header is derived from the arguments. `occurrence` numbers duplicate rows so each gets a unique record id.
    """
    payload = page["payload"]
    payload_digest = _labelled_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, occurrence, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest, 0, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _frame_record(headers, "application/http; msgtype=response", block)


def serialize_warcinfo(name: str, date: str) -> bytes:
    """Serialize the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _uuid_urn(f"{name} {date}"),
        "WARC-Date": date,
    }
    return _frame_record(
        headers,
        "application/warc-fields",
        b"software: halfmile\r\nformat: WARC File Format 1.1\r\n",
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream. Raise `ValueError` on corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut short")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_head, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == "response"
    payload_digest = headers["warc-payload-digest"]
    block_digest_matches = headers["warc-block-digest"] == _labelled_digest(block)
    if (
        not block_digest_matches
        or is_response
        and payload_digest != _labelled_digest(payload)
    ):
        raise ValueError(
            f"The record {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if headers["warc-target-uri"] == _UNKNOWN_URI
            else headers["warc-target-uri"]
        ),
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_head.splitlines()[1:])["content-length"])
        ),
        "payload_digest": base64.b32decode(payload_digest.removeprefix("sha1:")).hex(),
        "refers_to": refers_to,
        "refers_to_record": headers.get("warc-refers-to"),
    }


def _frame_record(headers: dict, content_type: str, block: bytes) -> bytes:
    headers = headers | {"Content-Type": content_type, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _target_uri(page: dict) -> str:
    """Return the page's URL, percent-encoded so spaces and line breaks cannot terminate the header."""
    return (
        _UNKNOWN_URI
        if page["url"] is None
        else quote(page["url"], safe=string.punctuation)
    )


def _record_id(page: dict, payload_digest: str, occurrence: int, date: str) -> str:
    return _uuid_urn(
        f"{page['page_id']} {_target_uri(page)} {payload_digest} {occurrence} {date}"
    )


def _uuid_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
