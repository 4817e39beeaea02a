"""Filters that select the source rows for an incremental load.

A condition takes the target table and returns a predicate on the source. High-water marks are
scalar subqueries, which Spark evaluates first and then pushes down to the source scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, xxhash64

from tierhouse.functions.dates import moment
from tierhouse.operators.joins import (
    prepare_lookup,
    null_safe_join_condition,
    anti_join,
)

ID_BLOCK, IDS_PER_BLOCK = "id_block", 10_000_000

Condition = Callable[[DataFrame], Column]


def filter_incremental(
    source: DataFrame, target: DataFrame | None, condition: Condition
) -> DataFrame:
    """Filter the source by ``condition``, or return it in full if there is no target yet."""
    return source if target is None else source.filter(condition(target))


def high_water_mark(column: str, default: object = None) -> Column:
    """Return an aggregate for the column's maximum, or ``default`` if it has no non-null values."""
    return coalesce(F.max(column), lit(default))


def above_high_water_mark(column: str, default: object = None) -> Condition:
    """Match values strictly above the target's high-water mark. A null mark matches nothing."""
    return (
        lambda target: col(column)
        > target.agg(high_water_mark(column, default)).scalar()
    )


def new_ids(column: str) -> Condition:
    """Match IDs above the target's maximum, which defaults to 0 for an empty target."""
    return above_high_water_mark(column, default=0)


def new_extracts(column: str = "process_date") -> Condition:
    """Match dates after the target's latest date, or all dates if the target is empty."""
    return lambda target: above_high_water_mark(column, default=moment(date.min))(
        target
    )


def id_block(column: str, block_size: int = IDS_PER_BLOCK) -> Column:
    """Return the index of the row's ID range as the partition column ``ID_BLOCK``.

    IDs increase over time and most changes affect recent ones, so few partitions are touched.
    """
    return floor(col(column) / block_size).alias(ID_BLOCK)


def find_new_records(
    source: DataFrame,
    target: DataFrame | None,
    key: Sequence[str],
    partition_column: str,
) -> DataFrame:
    """Return source rows whose ``key`` is not in the target, including late-arriving rows.

    Source and target are first compared by a per-partition checksum of the keys, which needs
    minimal shuffling. Only the partitions that differ are joined at row level.
    """
    if target is None:
        return source

    def compute_checksums(df: DataFrame) -> DataFrame:
        checksum = F.sum(xxhash64(*key).cast("decimal(20,0)"))
        return df.groupBy(partition_column).agg(checksum, count("*"))

    changed_partitions = prepare_lookup(
        compute_checksums(source)
        .subtract(compute_checksums(target))
        .select(partition_column)
    )

    def filter_to_changed_partitions(df: DataFrame) -> DataFrame:
        return df.alias("a").join(
            changed_partitions.alias("b"),
            null_safe_join_condition("a", "b", [partition_column]),
            "semi",
        )

    return anti_join(
        filter_to_changed_partitions(source), filter_to_changed_partitions(target), key
    )


def changed_since(column: str, lower_bound: date | datetime) -> Condition:
    """Match rows on or after ``lower_bound``. It is inclusive, so merge rather than append them."""
    return lambda target: col(column) >= moment(lower_bound)


def or_conditions(first: Condition, second: Condition) -> Condition:
    """Combine two conditions with OR. A row that matches both is selected once."""
    return lambda target: first(target) | second(target)


def filter_up_to_cutoff(
    df: DataFrame, cutoff: date | None, column: str = "process_date"
) -> DataFrame:
    """Return rows extracted on or before ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.filter(col(column) <= moment(cutoff))


def filter_after_cutoff(
    df: DataFrame, cutoff: date | None, column: str = "process_date"
) -> DataFrame:
    """Return rows extracted after ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.filter(col(column) > moment(cutoff))
