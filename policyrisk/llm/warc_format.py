"""Streaming reader and writer for WARC 1.1 records. Only one payload chunk is held in memory at a time."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

# Maps chunk table columns to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
BRACKETED_FIELDS = ("record_id", "refers_to")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters left unescaped in header values. All others, such as line breaks, are percent-encoded.
PRINTABLE = "".join(map(chr, range(0x20, 0x7F)))
LINE_END = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 4
MAX_HEADER_BYTES = 2**24


def write_records(stream: BinaryIO, chunks: Iterable[dict]) -> int:
    """Write each chunked record as a separate gzip member and return the record count.

    A record's chunks must be contiguous and in order, and their sizes must sum to ``payload_bytes``.
    """
    n_records, expected_key = 0, None
    for chunk in chunks:
        record_id = chunk["record_id"]
        if (record_id, chunk["chunk_no"]) != (expected_key or (record_id, 0)):
            raise ValueError(
                f"Chunk {chunk['chunk_no']} of record {record_id} is out of place."
            )
        if expected_key is None:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=31)
            remaining_bytes = chunk["payload_bytes"]
            stream.write(compressor.compress(_header(chunk)))
        stream.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        expected_key = (record_id, chunk["chunk_no"] + 1) if remaining_bytes else None
        if expected_key is None:
            stream.write(compressor.compress(2 * LINE_END) + compressor.flush())
            n_records += 1
    if expected_key:
        raise ValueError(
            f"The chunks of record {expected_key[0]} do not add up to its length."
        )
    return n_records


def _header(chunk: dict) -> bytes:
    http_header = chunk["http_header"] or b""
    lines = ["WARC/1.1"]
    for name, field in FIELDS.items():
        if chunk[name] is not None:
            value = quote(chunk[name], safe=PRINTABLE)
            lines.append(
                f"{field}: <{value}>"
                if name in BRACKETED_FIELDS
                else f"{field}: {value}"
            )
    if chunk["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines.append(f"Content-Length: {len(http_header) + chunk['payload_bytes']}")
    return "\r\n".join(lines).encode() + 2 * LINE_END + http_header


def read_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in a plain or gzipped archive.

    Each chunk carries the record's fields and the running length and SHA-1 of the payload.
    An empty payload yields one empty chunk.
    """
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_payload_chunks(
                stream, _read_record_header(stream), chunk_bytes
            )
        elif line.strip():
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")


def _read_record_header(stream: io.BufferedReader) -> dict:
    header_bytes = (
        _read_to_blank_line(stream, MAX_HEADER_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    parts = (
        line.decode(errors="replace").partition(":")
        for line in header_bytes.splitlines()
    )
    header = {field.strip().lower(): value.strip() for field, _, value in parts}
    record = {name: header.get(field.lower()) for name, field in FIELDS.items()}
    for name in (*BRACKETED_FIELDS, "target_uri"):
        if (record[name] or "").startswith("<"):
            record[name] = record[name][1:].removesuffix(">")
    if not header.get("content-length", "").isdecimal():
        raise ValueError(f"Record {record['record_id']} does not state its length.")

    content_length = int(header["content-length"])
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    http_header = (
        _read_to_blank_line(stream, min(content_length, MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    return record | {
        "http_header": http_header,
        "payload_bytes": content_length - len(http_header),
    }


def _read_to_blank_line(stream: io.BufferedReader, max_bytes: int) -> bytes:
    buffer = bytearray()
    while line := stream.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (LINE_END, b"\n"):
            break
    return bytes(buffer)


def _read_payload_chunks(
    stream: io.BufferedReader, record: dict, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1()
    length = record["payload_bytes"]
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"The archive ends inside record {record['record_id']}.")
        digest.update(data)
        cumulative_fields = {
            "bytes_so_far": end,
            "digest_so_far": b32encode(digest.digest()).decode(),
        }
        yield record | {
            "chunk_no": chunk_no,
            "data": data,
            "is_last": end == length,
        } | cumulative_fields
        record = record | {"http_header": None}
