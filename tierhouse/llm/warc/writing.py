"""Write pages as WARC response and revisit records."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    unhex,
    when,
)

from tierhouse.llm.corpus import document_key, text_or_empty
from tierhouse.llm.warc.archives import write_archive
from tierhouse.llm.warc.records import BLANK_LINE, PAGE_ID_FIELD
from tierhouse.llm.workers import map_slices
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources import files
from tierhouse.sources.scratch import pinned

# WARC profile for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_LEVEL = 3


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one record per row (``page_id``, ``url``, full ``html``) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits of it. Each partition becomes one ``.warc.gz``
    file with a gzip member per record, or a ``.warc`` file if ``compress`` is false. A retried task
    overwrites its own file, and a ``_SUCCESS`` marker is written on completion.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in a url
    is percent-encoded. A null id ranks lowest and is omitted from its record. Duplicate rows
    produce duplicate records. Extra columns are ignored, and empty input produces no archives.
    """
    if files.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    df = pages.select(
        document_key("page_id", "html"), "url", text_or_empty("html").alias("html")
    )
    large_pages = df.filter(octet_length("html") >= min_revisit_bytes)
    digests = pinned(
        large_pages.select("key", unhex(sha2("html", 256)).alias("digest"))
    )
    counts = digests.groupBy("digest").agg(
        F.max("key.doc_id").alias("original"), count("*")
    )
    originals = prepare_lookup(
        counts.toDF("digest", "original", "copies").filter("copies > 1")
    )
    is_original = col("key.doc_id").eqNullSafe(col("original"))
    revisits = (
        digests.join(originals, "digest").filter(~is_original).select("key", "original")
    )

    df = df.join(prepare_lookup(revisits.distinct()), "key", "left")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = df.select(_format_record(date).cast("binary").alias("record"))
    _write_archives(records, folder, date, compress)


def _write_archives(records: DataFrame, folder: str, date: str, compress: bool) -> None:
    """Stream each non-empty partition to its own archive file."""
    fs, hadoop_path = files.get_fs_and_path(records.sparkSession, folder)
    fs.mkdirs(hadoop_path)
    uri = fs.makeQualified(hadoop_path).toUri().toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialised = (
            record for batch in batches for record in batch.column(0).to_pylist()
        )
        if first := next(serialised, None):
            name = f"part-{TaskContext.get().partitionId():05}.warc{'.gz' if compress else ''}"
            chunks = (
                record + BLANK_LINE
                for record in chain(
                    [_build_warcinfo_record(name, date), first], serialised
                )
            )
            if compress:
                chunks = (
                    gzip.compress(chunk, _GZIP_LEVEL, mtime=0) for chunk in chunks
                )
            write_archive(uri, name, chunks)
            yield pa.record_batch({"name": [name]})

    map_slices(records, write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    files.create_text(records.sparkSession, f"{folder}/_SUCCESS", "")


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that holds an archive's metadata."""
    block = "software: tierhouse\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    lines = (f"{field}: {value}" for field, value in fields.items())
    return "\r\n".join(["WARC/1.1", *lines, "", block]).encode()


def _format_record(date: str) -> Column:
    """Serialise a row as a WARC record, excluding the trailing blank lines."""
    is_revisit = col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("html"),
        },
    )
    body = when(is_revisit, "").otherwise(col("html"))
    url = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("key.doc_id"),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: col("key.doc_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("html")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header and its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Derive a name-based UUID from the page id and the row's payload hash."""
    digest = md5(concat_ws(":", page_id_col, "key.text_hash"))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
