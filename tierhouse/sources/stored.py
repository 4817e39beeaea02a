"""File-based tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and a failed append
leaves partial data that advances the high-water mark. To avoid both, each write goes to its own
folder, and a small commit file then lists the folders that make up the table. Readers use the
latest commit and never see an incomplete write.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tierhouse.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from tierhouse.sources import files, views

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true"},
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot. Commit number 0 means the table has never been written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch_id: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path`` that supports a single writer and concurrent readers.

    A write with a ``batch_id`` is skipped if that batch has already been committed,
    which makes micro-batch replays idempotent.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"

    def last_commit(self) -> Commit:
        """Find the latest commit by exponential search, as streams create too many to list."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(commit_number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_number:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(latest_number)))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed. An existing table may be empty."""
        return self.last_commit().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self.read_if_exists()
        if df is None:
            raise MissingTableError(f"no table has been stored at {self.path}")
        return df

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if the table has never been written."""
        commit = self.last_commit()
        if commit.schema is None:
            return None
        return self._read(commit.folders, StructType.fromJson(commit.schema))

    def read_partitions(self, values: Collection[str | None]) -> DataFrame:
        """Read the partitions matching ``values`` without listing files in other partitions."""
        commit = self.last_commit()
        selected = {value or None for value in values}
        if commit.schema is None:
            raise MissingTableError(f"no table has been stored at {self.path}")
        folders = [
            folder
            for folder in commit.folders
            if parse_partition_folder(folder)[1] in selected
        ]
        return self._read(folders, StructType.fromJson(commit.schema))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Overwrite the entire table with ``df``."""
        return self._write(df, None, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append ``df`` without rewriting existing files."""
        return self._write(df, lambda folder: True, batch_id)

    def replace_partitions(
        self, df: DataFrame, values: Collection[str | None]
    ) -> StoredTable:
        """Overwrite the partitions matching ``values``, given as strings, with ``df``."""
        replaced = {value or None for value in values}
        return self._write(
            df, lambda folder: parse_partition_folder(folder)[1] not in replaced
        )

    def compact(self) -> StoredTable:
        """Compact many small appends by rewriting the table as a single load."""
        return self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List the load folders that are no longer referenced, for a retention job to expire."""
        latest = self.last_commit()
        active_loads = {folder.split("/")[0] for folder in latest.folders}
        unreferenced = set(files.list_names(self.spark, self.path)) - active_loads
        in_progress_prefix = _load_prefix(latest.number + 1)
        return [
            f"{self.path}/{load}"
            for load in sorted(unreferenced)
            if load < in_progress_prefix
        ]

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}.json"

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        views.record_view_dependency(self.path)
        if not folders:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*nulls)
        reader = self.spark.read.format(self.file_format).schema(schema)
        reader = reader.options(basePath=self.path, **_FORMAT_OPTIONS[self.file_format])
        return reader.load([f"{self.path}/{folder}" for folder in folders]).select(
            *schema.names
        )

    def _write(
        self,
        df: DataFrame,
        should_keep: Callable[[str], bool] | None,
        batch_id: int | None = None,
    ) -> StoredTable:
        """Write and commit ``df``, retaining the existing folders that satisfy ``should_keep``."""
        latest = self.last_commit()
        if (
            batch_id is not None
            and latest.batch_id is not None
            and batch_id <= latest.batch_id
        ):
            return self
        retained = list(filter(should_keep, latest.folders)) if should_keep else []
        if retained:
            self._require_same_layout(df.schema, latest)
        new_folders = self._write_load(df, latest.number + 1)
        if (
            retained
            and retained == latest.folders
            and self._read(new_folders, df.schema).isEmpty()
        ):
            return self
        commit = Commit(
            number=latest.number + 1,
            folders=retained + new_folders,
            schema=latest.schema if retained else df.schema.jsonValue(),
            batch_id=latest.batch_id if batch_id is None else batch_id,
        )
        try:
            commit_json = json.dumps(asdict(commit))
            files.create_text(self.spark, self._commit_path(commit.number), commit_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write"
            ) from error
        views.refresh_dependent_views(self.path)
        return self

    def _write_load(self, df: DataFrame, commit_number: int) -> list[str]:
        load = _load_prefix(commit_number) + uuid.uuid4().hex[:8]
        partition_columns = [self.partition_by] if self.partition_by else []
        if partition_columns:
            # Rebalance to write small partitions as one file and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_columns)
        writer = df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_columns).save(f"{self.path}/{load}")
        if not partition_columns:
            return [load]
        return [
            f"{load}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{load}")
        ]

    def _require_same_layout(self, schema: StructType, commit: Commit) -> None:
        expected = StructType.fromJson(commit.schema)
        if {column.simpleString() for column in schema} != {
            c.simpleString() for c in expected
        }:
            raise ConfigurationError(
                f"{self.path} holds {expected.simpleString()}, not {schema.simpleString()}"
            )
        partition_column, _ = parse_partition_folder(commit.folders[0])
        if partition_column != self.partition_by:
            raise ConfigurationError(
                f"{self.path} is partitioned by {partition_column}"
            )


def parse_partition_folder(folder: str) -> tuple[str | None, str | None]:
    """Parse the partition column, if any, and its string value from a folder in a commit."""
    column, _, value = folder.partition("/")[2].partition("=")
    return column or None, None if value in ("", _NULL_PARTITION) else unquote(value)


def _load_prefix(commit_number: int) -> str:
    return f"stored_load={commit_number:010d}_"
