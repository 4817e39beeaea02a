"""Parse crawled HTTP messages, handling chunked encoding, compression and charsets."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15}) *(?:;[^\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?([\w-]+)"""
_HEADER_CHARSET = re.compile(_CHARSET, re.IGNORECASE)
_META_CHARSET = re.compile(rf"<meta\s[^>]*?{_CHARSET}", re.IGNORECASE)

# Match browsers: limit the <meta> charset scan, and decode ASCII and Latin-1 as cp1252.
_CHARSET_SCAN_BYTES = 1024
_WESTERN = "cp1252"
_READ_AS_WESTERN = ("ascii", "iso8859-1")


class Message(NamedTuple):
    """An HTTP message: header fields keyed by lowercase name, and the de-chunked body."""

    fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Message:
        """Parse an HTTP request or response."""
        terminator = _HEADER_TERMINATOR.search(block)
        lines = block[: terminator.start()].decode("latin-1").split("\n")[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        is_chunked = "chunked" in fields.get("transfer-encoding", "").lower()
        body = block[terminator.end() :]
        return cls(fields, _decode_chunked_body(body) if is_chunked else body)

    def as_utf8(self) -> bytes | None:
        """Transcode the body to UTF-8 using browser rules. Return None if decompression fails."""
        body = _decompress(
            self.payload, self.fields.get("content-encoding", "").lower()
        )
        return body and _decode_text(body, self.fields.get("content-type", "")).encode(
            errors="replace"
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """De-chunk a body. Plain bodies pass through, as some crawlers de-chunk but keep the header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, content_encoding: str) -> bytes | None:
    if content_encoding in ("", "identity", "none"):
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send these with a gzip header, with a zlib header or as raw deflate.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                return zlib.decompressobj(wbits).decompress(payload)
    return None


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode a body, trying the BOM, header charset, meta charset, UTF-8 and cp1252 in order."""
    if body.startswith(codecs.BOM_UTF8):
        return body.decode(errors="replace")
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", errors="replace")
    prefix = body[:_CHARSET_SCAN_BYTES].decode("latin-1")
    for charset in _HEADER_CHARSET.findall(content_type) + _META_CHARSET.findall(
        prefix
    ):
        with suppress(LookupError, UnicodeError):
            codec = codecs.lookup(charset).name
            return body.decode(
                _WESTERN if codec in _READ_AS_WESTERN else codec, errors="replace"
            )
    with suppress(UnicodeDecodeError):
        return body.decode()
    return body.decode(_WESTERN, errors="replace")
