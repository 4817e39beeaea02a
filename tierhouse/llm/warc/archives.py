"""Executor-side archive I/O for any filesystem that Arrow supports."""

from __future__ import annotations

import io
import re
import string
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow.fs

_BUFFER_BYTES = 1024 * 1024


def open_archive(uri: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def write_archive(folder_uri: str, file_name: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file, which readers ignore, and rename it once complete."""
    fs, folder = _resolve_uri(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.writelines(chunks)
    fs.move(temp_path, f"{folder}/{file_name}")


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI, which may use s3a/s3n schemes and unescaped non-ASCII characters."""
    escaped = quote(uri, safe=string.punctuation)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", escaped))
