"""Serialize and parse WARC 1.1 records (ISO 28500) containing HTTP responses."""

import base64
import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header fields. WARC-Page-ID is an extension field that other readers ignore.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}

_BLANK_LINE = b"\r\n\r\n"


def record_bytes(row: Mapping) -> bytes:
    """Serialize a record, with its non-null `FIELDS` as headers and `http_headers` plus any `payload` as its block."""
    block = row["http_headers"] + (row["payload"] or b"")
    labelled_digest = (
        "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    )
    values = {**row, "payload_digest": labelled_digest}
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {values[name]}"
            for name, field in FIELDS.items()
            if values[name] is not None
        ),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _sha1_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to lower-case hex. Return None for any other digest."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive. Raise an error if it is corrupt."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = _read_headers(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record is not as long as it says")
        row = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
        if row["record_type"] in ("response", "revisit"):
            http_headers, separator, payload = (
                block.partition(_BLANK_LINE)
                if block.startswith(b"HTTP/")
                else (b"", b"", block)
            )
            yield row | {
                "payload_digest": _sha1_to_hex(row["payload_digest"]),
                "http_headers": http_headers + separator,
                "payload": payload if row["record_type"] == "response" else None,
            }
