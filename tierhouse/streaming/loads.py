"""Streaming loads that incrementally update a table. Each starts and returns its query.

State is kept in stored tables rather than Spark's state store. Late data is always accepted, so
the state store could never evict anything. Using it would also disable adaptive query execution
and its skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.deltas import ID_BLOCK, id_block
from tierhouse.operators.merge import (
    add_to_totals,
    merge_distinct,
    merge_newer,
    read_candidate_partitions,
)
from tierhouse.operators.versions import Versioning
from tierhouse.plans.bronze import Bronze
from tierhouse.sources.scratch import pinned
from tierhouse.sources.stored import StoredTable
from tierhouse.streaming.landing import LandingZone

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def append_stream(landing: LandingZone, table: StoredTable) -> StreamingQuery:
    """Append every landed file exactly once."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)

    return landing.feed(table, load_batch)


def ingest_stream(
    landing: LandingZone, bronze: Bronze, name: str, parse: Transform
) -> StreamingQuery:
    """Parse every landed text file exactly once into a bronze table and its quarantine table."""

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        bronze.land_lines(name, parse(lines_df), batch_id)

    return landing.feed(bronze.table(name), load_batch)


def merge_stream(
    landing: LandingZone,
    table: StoredTable,
    versioning: Versioning,
    prepare: Transform = _identity,
) -> StreamingQuery:
    """Upsert the latest record for each key, ignoring late-arriving older versions."""
    return landing.feed(
        table, lambda df, _: merge_newer(table, prepare(df), versioning)
    )


def running_totals_stream(
    landing: LandingZone, totals: StoredTable, keys: Sequence[str], transform: Transform
) -> StreamingQuery:
    """Apply ``transform`` to each batch and maintain sums of its non-key columns by ``keys``."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.replace(
            add_to_totals(totals.read_if_exists(), transform(batch_df), keys), batch_id
        )

    return landing.feed(totals, load_batch)


def corrected_totals_stream(
    landing: LandingZone,
    totals: StoredTable,
    versioning: Versioning,
    columns: Sequence[str],
    update_totals: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> StreamingQuery:
    """Maintain totals over the latest record for each key, applying corrections as they arrive.

    ``update_totals`` receives the stored totals and the batch's changelog: ``columns`` of each new
    current version with ``sign`` 1, and of each superseded version with ``sign`` -1.

    A state table alongside the totals holds each key's current version, partitioned by ID range of
    the first key column. A batch reads and rewrites only the affected partitions. State is written
    last, so a replay after a failure between the two writes computes the same changes.
    """
    state = StoredTable(totals.spark, f"{totals.path}/_versions", ID_BLOCK)
    key = [*versioning.key, ID_BLOCK]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = versioning.latest(batch_df, *versioning.order_by, *columns)
        latest_df = pinned(latest_df.select("*", id_block(key[0])))
        changes_df = latest_df.withColumn("sign", lit(1))
        if state.exists():
            changes_df = pinned(
                versioning.changes(
                    latest_df, read_candidate_partitions(state, latest_df, key)
                )
            )
        totals.replace(update_totals(totals.read_if_exists(), changes_df), batch_id)
        merge_distinct(state, changes_df.filter(col("sign") == 1).drop("sign"), key)

    return landing.feed(totals, load_batch)
