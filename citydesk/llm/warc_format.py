"""The bytes of a WARC record (ISO 28500), as tasks write and read them."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# An empty line ends the header of a record and of an HTTP message, and two more end the record.
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_VERSION = re.compile(rb"(?:\r\n)*WARC/\d+\.\d+\r\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")

# The values of each field, by its name in lower case.
Fields = dict[str, list[str]]


class Record(NamedTuple):
    """A record's header `fields` and `block`, or bytes that are no whole record and their fault."""

    fields: Fields
    block: bytes
    fault: str | None = None


def gzip_member(record: bytes, level: int) -> bytes:
    """A record compressed on its own, so that a reader can start at it. It ends in a zero byte.

    A member ends with its size. Where that is too large to end in zero, an empty member follows.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, _GZIP_WBITS)
    )


def parse_fields(lines: bytes) -> Fields:
    fields: Fields = {}
    for line in _HEADER_CONTINUATION.sub(" ", lines.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip(" \t\r"))
    return fields


def first(fields: Fields, name: str) -> str | None:
    return fields[name][0] if name in fields else None


class _ChunkReader:
    """Bytes that arrive in chunks, of which only the unread ones are held."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._unread = bytearray()

    def peek(self, size: int) -> bytes:
        while len(self._unread) < size and (chunk := next(self._chunks, None)):
            self._unread += chunk
        return bytes(self._unread[:size])

    def read(self, size: int) -> bytes:
        taken = self.peek(size)
        del self._unread[:size]
        return taken

    def read_through(self, mark: bytes) -> bytes:
        while (at := self._unread.find(mark)) < 0 and (
            chunk := next(self._chunks, None)
        ):
            self._unread += chunk
        return self.read(at + len(mark) if at >= 0 else len(self._unread))


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """A file's records. A block goes by its length, so text in it is never taken for a record."""
    stream = _ChunkReader(chunks)
    while head := stream.read_through(BLANK_LINE):
        version = _VERSION.match(head)
        fields = parse_fields(head[version.end() :]) if version else {}
        if length := _LENGTH.fullmatch(first(fields, "content-length") or ""):
            block = stream.read(int(length[0]))
            is_whole = stream.peek(len(BLANK_LINE)) == BLANK_LINE
            yield Record(fields, block, None if is_whole else "wrong_length")
        elif head.strip():
            yield Record(fields, head, "no_length" if version else "not_a_record")


def _decode_chunked_body(body: bytes) -> bytes:
    """A body without its chunk sizes; crawlers that have removed them often leave the header."""
    chunks, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        if not (length := int(size[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size.end() : size.end() + length])
        at = size.end() + len(chunks[-1])
    return body


def parse_http_message(block: bytes) -> tuple[str, Fields, bytes]:
    """The first line, the headers and the payload of a request or a response."""
    head, _, body = block.partition(BLANK_LINE)
    first_line, _, lines = head.partition(b"\r\n")
    headers = parse_fields(lines)
    is_chunked = "chunked" in (first(headers, "transfer-encoding") or "").lower()
    return (
        first_line.decode(errors="replace"),
        headers,
        _decode_chunked_body(body) if is_chunked else body,
    )
