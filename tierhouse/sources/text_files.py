"""Read and write folder trees of small text files, with one row per file.

Spark's writers cannot set output file names, and its readers skip empty files and names starting
with ``_`` or ``.``, so the executors use PyArrow file systems instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from tierhouse.sources.files import qualify_path


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``modified_at`` and ``text`` of every file in a folder's subfolders.

    Subfolders are listed in parallel, and the file paths are repartitioned before reading.
    """
    root = quote(qualify_path(spark, folder), safe="/:@")

    def get_filesystem():
        from pyarrow import fs

        filesystem, base_path = fs.FileSystem.from_uri(root)
        return fs.SubTreeFileSystem(base_path, filesystem)

    def make_lister(recursive: bool):
        def list_entries(batches: Iterator) -> Iterator:
            from pyarrow import fs, record_batch

            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                infos = get_filesystem().get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
                if infos := [info for info in infos if info.is_file == recursive]:
                    mtimes = [info.mtime_ns // 1000 for info in infos]
                    yield record_batch(
                        {"path": [info.path for info in infos], "micros": mtimes}
                    )

        return list_entries

    def read_contents(batches: Iterator) -> Iterator:
        filesystem = get_filesystem()
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            with filesystem.open_input_stream(
                row["path"][0].as_py(), compression=None
            ) as stream:
                yield row.append_column("content", [stream.read()])

    schema = "path string, micros long"
    parallelism = spark.sparkContext.defaultParallelism
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    folders_df = root_df.mapInArrow(make_lister(recursive=False), schema).repartition(
        parallelism
    )
    files_df = folders_df.mapInArrow(make_lister(recursive=True), schema).repartition(
        parallelism
    )
    return files_df.mapInArrow(read_contents, f"{schema}, content binary").select(
        "path",
        timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("text"),
    )


def write_text_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to its ``path`` under a folder that all executors share.

    Writes run on the executors and are idempotent: a retried task overwrites the same files.
    """
    root = folder if "://" in folder else os.path.abspath(folder)

    def write_partition(rows: Iterable[Row]) -> None:
        from pyarrow.fs import FileSystem

        filesystem, base_path = FileSystem.from_uri(root)
        for path, text in rows:
            if ".." in path.split("/"):
                raise ValueError(f"{path} would leave {root}")
            filesystem.create_dir(f"{base_path}/{path}".rpartition("/")[0])
            with filesystem.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                stream.write(f"{text}\n".encode())

    files_df.select("path", "text").foreachPartition(write_partition)
