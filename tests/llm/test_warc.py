"""Tests for WARC round trips and record boundary detection. The pages are synthetic."""

import gzip
import hashlib
import zlib

import pytest

from tests.llm.support import random_text, table, with_reserved_columns
from tests.support.compare import assert_rows_equal
from tierhouse.llm import jobs
from tierhouse.llm.warc import (
    DamagedArchiveError,
    read_pages,
    read_records,
    write_pages,
)
from tierhouse.llm.warc.archives import write_archive
from tierhouse.llm.warc.messages import Message

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, length: int | None = None) -> bytes:
    length = len(block) if length is None else length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % length
    return header + block + b"\r\n\r\n"


# Payloads with embedded record chains, a record ending with its outer record, and malformed headers.
FALSE_BOUNDARY_PAYLOADS = [
    record(b"inner") * 40,
    b"text " + record(b"ends with its host")[:-4],
    record(b"", length=10**15),
    b"WARC/1.1\r\nno header",
    gzip.compress(record(b"inner"), mtime=0) * 5,
    b"",
    bytes(range(256)) * 20,
]


def test_sample_pages_round_trip(spark, corpus_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in table(corpus_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }

    def build_expected_row(page_id, payload):
        original_id = max_id_by_payload[payload] if len(payload) >= 1000 else page_id
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert_rows_equal(
        jobs.archive_pages(spark, corpus_dir),
        [build_expected_row(*p) for p in payloads.items()],
    )


@pytest.mark.parametrize(
    ("name", "size"), [("a b.warc", 97), ("a.warc", 10**6), ("a.gz", 211)]
)
def test_ignores_embedded_records_regardless_of_range_boundaries(
    spark, tmp_path, name, size
):
    records = [record(block) for block in FALSE_BOUNDARY_PAYLOADS * 2]
    if name.endswith(".gz"):
        records = [gzip.compress(raw_record, compresslevel=0) for raw_record in records]
    (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    actual = (
        read_records(spark, str(tmp_path), range_bytes=size).orderBy("offset").collect()
    )
    assert [row.payload for row in actual] == FALSE_BOUNDARY_PAYLOADS * 2


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 3)[:-20]
    )
    with pytest.raises(DamagedArchiveError, match=f"byte {len(record(b'whole'))}"):
        read_records(spark, str(tmp_path))
    assert_rows_equal(
        read_records(spark, str(tmp_path), strict=False).select("payload"),
        [(b"whole",)],
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = random_text(300_000, "long")
    embedded_records = record(b"inner").decode() * 3
    rows = [
        *[(n, "u", large_html) for n in (None, 1, 1, 2, 2)],
        *[(n, "u", small_html) for n in (3, 4)],
        (5, None, None),
        (6, "a b\r\nWARC-Type: revisit", embedded_records),
        (7, "u", long_html),
    ]
    write_pages(
        with_reserved_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        f"{tmp_path}/pages",
    )
    assert_rows_equal(
        read_pages(spark, f"{tmp_path}/pages", range_bytes=500_000),
        [
            *[(n, "u", "revisit", 2, large_html) for n in (None, 1, 1)],
            *[(2, "u", "response", None, large_html)] * 2,
            *[(n, "u", "response", None, small_html) for n in (3, 4)],
            (5, "about:blank", "response", None, ""),
            (6, "a%20b%0D%0AWARC-Type:%20revisit", "response", None, embedded_records),
            (7, "u", "response", None, long_html),
        ],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/pages")
    assert read_pages(spark, f"{tmp_path}/pages").isEmpty()


@pytest.mark.parametrize(
    ("compress", "unpack"), [(True, gzip.decompress), (False, bytes)]
)
def test_archives_can_be_read_sequentially_by_other_tools(
    spark, tmp_path, compress, unpack
):
    rows = [(n, "u", random_text(50, n)) for n in range(3)]
    output_dir = tmp_path / "a b%é"
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    write_pages(pages_df, str(output_dir), compress=compress)
    (archive,) = output_dir.glob("*.warc.gz" if compress else "*.warc")

    remaining = unpack(archive.read_bytes())
    record_types = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        record_types.append(fields["WARC-Type"])
        remaining = remaining[int(fields["Content-Length"]) + 4 :]
    assert record_types == ["warcinfo", "response", "response", "response"]
    assert_rows_equal(
        read_pages(spark, str(output_dir)).select("page_id", "url", "content"), rows
    )
    with pytest.raises(FileExistsError):
        write_pages(pages_df, str(output_dir))


def test_failed_and_retried_writes_leave_one_complete_archive(spark, tmp_path):
    def yield_partial_then_fail():
        yield record(b"half")[:-9]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_archive(tmp_path.as_uri(), "part.warc", yield_partial_then_fail())
    for _ in range(2):
        write_archive(tmp_path.as_uri(), "part.warc", [record(b"whole")])
    assert_rows_equal(
        read_records(spark, str(tmp_path)).select("payload"), [(b"whole",)]
    )


@pytest.mark.parametrize(
    ("header", "body", "text"),
    [
        (
            "Transfer-Encoding: chunked",
            b"2\r\nab\r\n3;x=y\r\n\r\nc\r\n0\r\n\r\n",
            "ab\r\nc",
        ),
        ("Transfer-Encoding: chunked", b"<p>joined before", "<p>joined before"),
        ("Content-Encoding: GZIP", gzip.compress("é".encode(), mtime=0), "é"),
        ("Content-Encoding: deflate", zlib.compress(b"bare", wbits=-15), "bare"),
        ("Content-Encoding: br", b"\x0b\x00", None),
        ("Content-Type: text/html; charset=ISO-8859-1", b"\x93caf\xe9\x94", "“café”"),
        (
            "Content-Type: a/b; charset=hex",
            b"<meta charset=sjis>\x93\xfa",
            "<meta charset=sjis>日",
        ),
        ("Content-Type: text/html; charset=utf-8", "é".encode("utf-16"), "é"),
        ("Content-Type: text/html; charset=utf-8", b"a\xff", "a�"),
        ("Server: any", b"caf\xe9", "café"),
        ("Server: any", b"", ""),
    ],
)
def test_http_body_decoding_matches_browser_behaviour(header, body, text):
    message = Message.parse(f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body)
    assert message.as_utf8() == (None if text is None else text.encode())


def test_decodes_crawled_page_content_and_preserves_raw_payload(spark, tmp_path):
    payload = gzip.compress("привет".encode("koi8-r"))
    response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
        b"Content-Type: text/html; charset=koi8-r\r\n\r\n%x\r\n%b\r\n0\r\n\r\n"
    ) % (len(payload), payload)
    warc_record = record(response).replace(
        b"resource", b"response\r\nContent-Type: application/http"
    )
    (tmp_path / "crawl.warc").write_bytes(warc_record)
    assert_rows_equal(read_pages(spark, str(tmp_path)).select("content"), [("привет",)])
    assert_rows_equal(
        read_records(spark, str(tmp_path)).select("payload"), [(payload,)]
    )
