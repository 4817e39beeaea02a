"""Parse individual WARC records, either uncompressed or stored as gzip members."""

from __future__ import annotations

import io
import zlib
from typing import BinaryIO, NamedTuple

from tierhouse.errors import TierhouseError
from tierhouse.llm.warc.messages import Message

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
# WARC defines about twenty fields. The cap rejects payloads that look like an unbounded header.
_MAX_HEADER_FIELDS = 256
_INFLATE_BYTES = 16 * 1024


class DamagedArchiveError(TierhouseError):
    """Raised when an archive is not a contiguous sequence of valid records up to EOF."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def message(self) -> Message:
        """The block parsed as an HTTP message. A non-HTTP block is used as the payload as is."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return Message.parse(self.block)
        return Message(self.fields, self.block)


def find_next_record_offset(
    stream: BinaryIO, offset: int, is_gzipped: bool
) -> int | None:
    """Return the next record's offset, or None if no plausible record starts at ``offset``."""
    stream.seek(offset)
    if is_gzipped:
        member = _inflate_member(stream)
        return stream.tell() if member and _read_fields(io.BytesIO(member)) else None
    fields = _read_fields(stream)
    return fields and stream.tell() + int(fields["content-length"]) + len(BLANK_LINE)


def read_record(stream: BinaryIO, is_gzipped: bool) -> Record | None:
    """Read the record at the current position, or return None if its terminator is invalid."""
    source = io.BytesIO(_inflate_member(stream)) if is_gzipped else stream
    fields = _read_fields(source)
    block = source.read(int(fields["content-length"]))
    terminator = source.read() if is_gzipped else source.read(len(BLANK_LINE))
    return Record(fields, block) if terminator == BLANK_LINE else None


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    for _ in range(_MAX_HEADER_FIELDS):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n":
            length = fields.get("content-length", "")
            return fields if length.isdecimal() and len(length) < 19 else None
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip()
    return None


def _inflate_member(stream: BinaryIO) -> bytes | None:
    """Decompress one gzip member and seek to its end. Return None if it is invalid or truncated."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    try:
        while not decompressor.eof and (compressed := stream.read(_INFLATE_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else None
