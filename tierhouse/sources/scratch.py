"""Working storage in the folder that the cluster shares, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive the executor that computed
them. Every folder gets a fresh random name, and only such folders are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import ConfigurationError
from tierhouse.sources import files

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a shared temporary folder and delete it on exit, even if the block raises."""
    folder = new_scratch_folder(spark, label)
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so that streams do not accumulate them."""
    with temporary_folder(spark, "intermediates") as folder:
        token = _enclosing_folder.set(folder)
        try:
            yield
        finally:
            _enclosing_folder.reset(token)


def write_intermediate(rows: DataFrame, **options: str) -> str:
    """Write ``rows`` to a new scratch folder and return its path.

    The folder is deleted when the enclosing ``short_lived_intermediates`` block exits, or on
    application exit if there is no such block.
    """
    if parent_folder := _enclosing_folder.get():
        folder = f"{parent_folder}/{uuid.uuid4().hex}"
    else:
        folder = new_scratch_folder(rows.sparkSession, "intermediate")
    rows.write.options(**options).parquet(folder)
    if not parent_folder:
        fs, hadoop_path = files.get_fs_and_path(rows.sparkSession, folder)
        fs.deleteOnExit(hadoop_path)
    return folder


def pinned(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back to truncate their lineage.

    This also gives the optimizer accurate size statistics. ``checkpoint()`` retains the previous
    size estimate instead, which grows without bound in iterative joins.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_intermediate(rows))
