"""Read archives of any size in byte ranges, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload.
Tasks therefore only emit candidates: each possible record offset, with the offset of its
successor. A candidate is a real record if it is reachable from offset 0 via successor links.
Pointer jumping resolves this, first within each range and then across ranges, where the number of
passes is logarithmic in the number of ranges per file. Payloads are only read afterwards.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, sequence

from tierhouse.llm.warc.archives import open_archive
from tierhouse.llm.warc.records import (
    GZIP_MAGIC,
    PAGE_ID_FIELD,
    PLAIN_MAGIC,
    DamagedArchiveError,
    read_record,
    find_next_record_offset,
)
from tierhouse.llm.workers import (
    SLICE_BYTES,
    spark_to_arrow_schema,
    to_record_batch,
    map_slices,
)
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

RANGE_BYTES = 8 * 1024 * 1024

_TASK_BYTES = 64 * 1024 * 1024
_CANDIDATES_SCHEMA = "path string, offset long, successor long, exit long"
_RECORDS_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"

_log = logging.getLogger(__name__)


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
    as_utf8: bool = False,
) -> DataFrame:
    """Return the ``path``, ``offset``, header ``fields`` and ``payload`` of every record.

    ``path`` is a file or folder on any filesystem that Arrow supports. ``*.gz`` files must hold one
    gzip member per record. Records may span ranges, and empty files yield no rows. A broken record
    chain raises DamagedArchiveError if ``strict``; otherwise it is logged and the preceding
    records are returned. With ``as_utf8``, payloads are decompressed and transcoded to UTF-8;
    those compressed with anything other than gzip or deflate are null.
    """
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    archives = files_df.select(col("_metadata.file_path").alias("path"), "length")
    total_size, max_size = (
        n or 1 for n in archives.agg(F.sum("length"), F.max("length")).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_size // _TASK_BYTES
    )

    start_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    ranges = archives.withColumn("start", explode(start_offsets)).repartition(
        num_partitions
    )
    candidates = pinned(
        map_slices(
            ranges,
            lambda batches: _scan_ranges(batches, range_bytes),
            _CANDIDATES_SCHEMA,
        )
    )
    entries = _find_reachable_offsets(
        candidates, passes=((max_size - 1) // range_bytes).bit_length()
    )

    max_exits = entries.groupBy("path").agg(F.max("exit").alias("reach"))
    coverage = archives.join(max_exits, "path", "left").fillna({"reach": 0})
    if corrupt := coverage.filter("reach < length").first():
        _report_corruption(
            f"{corrupt.path} holds no record at byte {corrupt.reach}", strict
        )
    schema = spark_to_arrow_schema(_RECORDS_SCHEMA)
    entries = entries.repartition(num_partitions)
    return map_slices(
        entries,
        lambda batches: _read(batches, schema, strict, as_utf8),
        _RECORDS_SCHEMA,
    )


def read_pages(
    spark: SparkSession,
    path: str,
    content: Column | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content`` of each page.

    ``content`` defaults to the decoded text, but can be any expression over the binary ``payload``.
    Revisits resolve to the content and page id of the referenced response; both are null if that
    response is missing from the archives. Other record types are dropped.
    """
    fields, is_text = col("fields"), content is None
    content = col("payload").cast("string") if is_text else content
    records = read_records(spark, path, range_bytes, as_utf8=is_text).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original_id"),
        content.alias("content"),
    )
    records = pinned(records)
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("content")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "content"
    )
    originals = originals.join(revisits.select("original_id").distinct(), "original_id")
    originals = prepare_lookup(originals.dropDuplicates(["original_id"]))
    resolved = revisits.join(originals, "original_id", "left")
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content")


def _scan_ranges(
    ranges: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Scan each byte range for candidate record offsets."""
    for split in (split for batch in ranges for split in batch.to_pylist()):
        path, start, is_gzipped = (
            split["path"],
            split["start"],
            split["path"].endswith(".gz"),
        )
        magic = GZIP_MAGIC if is_gzipped else PLAIN_MAGIC
        with open_archive(path) as stream:
            stream.seek(start)
            matches = re.finditer(
                re.escape(magic), stream.read(range_bytes + len(magic) - 1)
            )
            candidates = [start + match.start() for match in matches]
            links = [
                (offset, find_next_record_offset(stream, offset, is_gzipped))
                for offset in candidates
            ]
        if links := [link for link in links if link[1] and link[1] <= split["length"]]:
            offsets, successors = np.array(links, np.int64).T
            exits = _find_exit_offsets(offsets, successors)
            columns = [pa.repeat(path, len(links)), offsets, successors, exits]
            yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's chain to the first offset that is not a candidate in this range."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    tail_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while not np.array_equal(tail_idx[tail_idx], tail_idx):
        tail_idx = tail_idx[tail_idx]
    return successors[tail_idx]


def _find_reachable_offsets(candidates: DataFrame, passes: int) -> DataFrame:
    """Return each range's entry ``offset`` and ``exit`` on the chain that starts at offset 0.

    Each pass marks the targets of all reached entries and doubles every pointer's jump distance.
    """
    join_keys = ["path", "offset"]
    entry_offset = explode(array("exit", lit(0))).alias("offset")
    entries = candidates.join(
        candidates.select("path", entry_offset).distinct(), join_keys
    )
    initial_state = {"jump": col("exit"), "is_reached": col("offset") == 0}
    entries = pinned(entries.drop("successor").withColumns(initial_state))
    for _ in range(passes):
        reached = entries.filter("is_reached")
        targets = reached.selectExpr("path", "jump AS offset", "true AS is_marked")
        next_hops = entries.selectExpr("path", "offset AS jump", "jump AS further")
        joined = entries.join(targets, join_keys, "left").join(
            next_hops, ["path", "jump"], "left"
        )
        is_reached = (col("is_reached") | col("is_marked").isNotNull()).alias(
            "is_reached"
        )
        jump = coalesce("further", "jump").alias("jump")
        entries = pinned(joined.select(*join_keys, "exit", jump, is_reached))
    return entries.filter("is_reached").select(*join_keys, "exit")


def _read(
    entries: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool, as_utf8: bool
) -> Iterator[pa.RecordBatch]:
    """Read the records between each verified entry offset and its exit offset."""
    for entry in (entry for batch in entries for entry in batch.to_pylist()):
        path, rows, buffered_bytes = entry["path"], [], 0
        with open_archive(path) as stream:
            stream.seek(entry["offset"])
            while (offset := stream.tell()) < entry["exit"]:
                if buffered_bytes > SLICE_BYTES:
                    yield to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
                if record := read_record(stream, path.endswith(".gz")):
                    payload = (
                        record.message.as_utf8() if as_utf8 else record.message.payload
                    )
                    rows.append((path, offset, record.fields, payload))
                    buffered_bytes += max(len(payload or b""), stream.tell() - offset)
                else:
                    _report_corruption(
                        f"the record at byte {offset} of {path} has no proper end",
                        strict,
                    )
        yield to_record_batch(rows, schema)


def _report_corruption(message: str, strict: bool) -> None:
    if strict:
        raise DamagedArchiveError(message)
    _log.warning("%s", message)
