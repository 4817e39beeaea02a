"""Incremental writes to stored tables: append, upsert and running totals.

Each write is one atomic commit. An interrupted write leaves the table unchanged and can be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tierhouse.errors import AmbiguousMergeError
from tierhouse.operators.deltas import Condition, filter_incremental
from tierhouse.operators.joins import null_safe_join_condition, semi_join, anti_join
from tierhouse.operators.versions import Versioning
from tierhouse.sources.scratch import pinned
from tierhouse.sources.stored import StoredTable


def append_incremental(
    table: StoredTable, source: DataFrame, condition: Condition
) -> None:
    """Append the ``source`` rows that match ``condition``, or all rows on the initial load."""
    table.append(filter_incremental(source, table.read_if_exists(), condition))


def merge_incremental(
    table: StoredTable, source: DataFrame, versioning: Versioning, condition: Condition
) -> None:
    """Upsert the latest row per key among those matching ``condition`` (all on initial load)."""
    changes = versioning.latest(
        filter_incremental(source, table.read_if_exists(), condition)
    )
    merge_distinct(
        table, pinned(changes) if table.exists() else changes, versioning.key
    )


def merge_newer(table: StoredTable, source: DataFrame, versioning: Versioning) -> None:
    """Upsert the latest row per key if newer than the stored row, so load order doesn't matter."""
    changes = versioning.latest(source)
    target = table.read_if_exists()
    if target is not None:
        changes = versioning.newer_than(changes, target)
    merge_distinct(
        table, pinned(changes) if table.exists() else changes, versioning.key
    )


def merge_into(table: StoredTable, changes: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert ``changes`` into ``table``, matching on ``key_cols`` with null-safe equality.

    For a partitioned table, only partitions that gain or lose a row are rewritten. A row that
    moves between partitions is removed from the old one, even if that leaves it empty.
    Duplicate keys in ``changes`` raise ``AmbiguousMergeError``, since no row takes precedence.
    """
    changes = pinned(changes)
    if not changes.groupBy(*key_cols).count().filter("count > 1").isEmpty():
        raise AmbiguousMergeError(
            f"several changes for {table.path} have the same {list(key_cols)}"
        )
    merge_distinct(table, changes, key_cols)


def merge_distinct(
    table: StoredTable, changes: DataFrame, key_cols: Sequence[str]
) -> None:
    """Merge ``changes``, which must have unique keys and be cheap to read more than once."""
    if not table.exists():
        table.replace(changes)
    elif table.partition_by is None:
        if not changes.isEmpty():
            table.replace(upsert(table.read(), changes, key_cols))
    else:
        partitions_df = changes.select(table.partition_by)
        if table.partition_by not in key_cols:
            matched = semi_join(table.read(), changes, key_cols)
            partitions_df = partitions_df.union(matched.select(table.partition_by))
        if partitions := _get_partition_values(partitions_df, table):
            table.replace_partitions(
                upsert(table.read_partitions(partitions), changes, key_cols), partitions
            )


def upsert(target: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``changes`` plus the ``target`` rows whose key is not in ``changes``."""
    return anti_join(target, changes, key_cols).unionByName(changes)


def with_merge_actions(
    table: StoredTable, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column marking each change as an insert or an update."""
    if not table.exists():
        return changes.withColumn("action", lit("inserted"))
    changes = pinned(changes)
    existing = read_candidate_partitions(table, changes, key_cols).select(
        *key_cols, lit("updated").alias("action")
    )
    return (
        changes.alias("arrived")
        .join(
            existing.alias("known"),
            null_safe_join_condition("arrived", "known", key_cols),
            "left",
        )
        .select("arrived.*", coalesce("known.action", lit("inserted")).alias("action"))
    )


def read_candidate_partitions(
    table: StoredTable, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read ``table``, pruned to the partitions in ``changes`` if partitioned by a key column."""
    if table.partition_by not in key_cols:
        return table.read()
    return table.read_partitions(_get_partition_values(changes, table))


def add_to_totals(
    totals: DataFrame | None, changes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the non-grouping columns of ``changes`` to each group's totals, preserving types."""
    combined = (
        changes
        if totals is None
        else changes.unionByName(totals.select(*changes.columns))
    )
    measures = [field for field in changes.schema if field.name not in group_cols]
    return combined.groupBy(*group_cols).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )


def _get_partition_values(df: DataFrame, table: StoredTable) -> list[str | None]:
    """Collect the distinct partition values in ``df``, bounded by the table's partition count."""
    values = df.select(col(table.partition_by).cast("string")).distinct()
    return [value for (value,) in values.collect()]
