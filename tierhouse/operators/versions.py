"""Deduplication and change detection for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tierhouse.operators.joins import null_safe_join_condition


@dataclass(frozen=True)
class Versioning:
    """The key columns of a row and the columns that order its versions. Nulls sort first."""

    key: Sequence[str]
    order_by: Sequence[str]

    def latest(self, df: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
        """Return the latest row per key, with the key and ``columns`` (default: all columns).

        Uses an aggregate instead of a window, so each task shuffles one row per key regardless of
        the number of versions and duplicates. ``aggregates`` are computed over all rows per key.
        """
        output_cols = [*self.key, *columns] if columns else df.columns
        value_cols = [
            name for name in output_cols if name not in (*self.key, *self.order_by)
        ]
        latest_df = df.groupBy(*self.key).agg(
            F.max(struct(*self.order_by, *value_cols)).alias("_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        return latest_df.select("*", "_row.*").select(*output_cols, *aggregates)

    def newer_than(self, incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return incoming rows that have a new key or a newer version than the stored row."""
        versions_df = stored_df.select(*self.key, *self.order_by).alias("stored")
        is_stale = self.version("arrived") <= self.version("stored")
        condition = null_safe_join_condition("arrived", "stored", self.key) & is_stale
        return incoming_df.alias("arrived").join(versions_df, condition, "anti")

    def version(self, alias: str) -> Column:
        """Return a struct of an aliased DataFrame's ordering columns, for comparing versions."""
        return struct(*(f"{alias}.{name}" for name in self.order_by))

    def changes(self, incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Return new and updated rows with ``sign`` 1, and the rows they replace with -1.

        Both DataFrames must have the same columns and one row per key.
        """

        def build_signed_row(alias: str, sign: int) -> Column:
            columns = (f"{alias}.{name}" for name in incoming_df.columns)
            return struct(*columns, lit(sign).alias("sign"))

        is_new_key = col("current._is_known").isNull()
        added = build_signed_row("arrived", 1)
        retracted = build_signed_row("current", -1)
        change_rows = when(is_new_key, array(added)).otherwise(array(added, retracted))
        existing_df = current_df.withColumn("_is_known", lit(True)).alias("current")
        return (
            incoming_df.alias("arrived")
            .join(
                existing_df,
                null_safe_join_condition("arrived", "current", self.key),
                "left",
            )
            .filter(is_new_key | (self.version("arrived") > self.version("current")))
            .select(inline(change_rows))
        )
