"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from uuid import NAMESPACE_URL, uuid5

BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 20

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_COUNT = re.compile(r"[0-9]{1,18}")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names. If set, `error` explains why its block is unusable."""

    fields: dict[str, str]
    block: bytes
    error: str | None = None


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID that is stable across task retries."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if _COUNT.fullmatch(fields.get(name, "")) else None


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response for `payload`, using chunked transfer encoding unless `chunk_bytes` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None:
        return b"%bContent-Length: %d\r\n\r\n%b" % (header, len(payload), payload)
    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in _split_into_chunks(payload, chunk_bytes)
    )
    return b"".join(
        [header, b"Transfer-Encoding: chunked\r\n\r\n", *chunks, b"0\r\n\r\n"]
    )


def extract_http_body(message: bytes) -> bytes:
    """Return an HTTP message's body, decoding any chunked encoding. Raise `ValueError` if the framing is invalid."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise ValueError("the HTTP header doesn't end")
    if header_end.end() == len(message) or not _CHUNKED.search(
        message, 0, header_end.start()
    ):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while chunk_header := _CHUNK_HEADER.match(message, position):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = _LINE_END.match(
            message, min(chunk_header.end() + size, len(message))
        )
        if not chunk_end:
            break
        chunks.append(message[chunk_header.end() : chunk_end.start()])
        position = chunk_end.end()
    raise ValueError("the chunked framing is broken")


def serialize_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one serialized record, or a first segment and its continuations if the block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _frame_record(fields, block)
        return
    first, *rest = _split_into_chunks(block, segment_bytes)
    yield _frame_record({**fields, "WARC-Segment-Number": 1}, first)
    for segment_number, segment in enumerate(rest, start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield _frame_record(continuation, segment)


def parse_records(fragments: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from one archive's consecutive fragments, resuming at the next version line after corrupt data."""
    stream = io.BufferedReader(_FragmentStream(iter(fragments)))
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        fields = _read_fields(stream)
        length = get_int_field(fields, "content-length")
        if length is None:
            yield WarcRecord(fields, b"", "the record has no valid Content-Length")
            continue
        block = _read_up_to(stream, length)
        is_complete = stream.read(len(BLANK_LINE)) == BLANK_LINE
        yield WarcRecord(
            fields,
            block,
            None if is_complete else "the record doesn't end where its length says",
        )


def _split_into_chunks(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _frame_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length can't allocate more than the archive's size."""
    parts = []
    while part := stream.read(min(length, READ_BYTES)):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


class _FragmentStream(io.RawIOBase):
    """A readable stream over an iterator of byte fragments, which must be non-empty."""

    def __init__(self, fragments: Iterator[bytes]):
        self._fragments = fragments
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        unread = self._unread or memoryview(next(self._fragments, b""))
        count = min(len(buffer), len(unread))
        buffer[:count], self._unread = unread[:count], unread[count:]
        return count
