"""Reconcile two builds of a table. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tierhouse.functions.columns import matching_condition_names
from tierhouse.operators.joins import null_safe_join_condition


def keyed_diff(
    baseline: DataFrame, candidate: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or changed between two builds that have one row per key.

    ``changed_columns`` is empty for added and removed rows. The ``before`` and ``after`` structs
    hold the two versions of the row and are null where it does not exist.
    """

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, struct(*baseline.columns).alias(name)).alias(f"_{name}")

    before, after = col("before"), col("after")
    in_both = before.isNotNull() & after.isNotNull()
    change_conditions = {
        name: in_both & ~before[name].eqNullSafe(after[name])
        for name in baseline.columns
        if name not in key
    }
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        pack_rows(baseline, "before")
        .join(
            pack_rows(candidate, "after"),
            null_safe_join_condition("_before", "_after", key),
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *(
                coalesce(f"_before.{name}", f"_after.{name}").alias(name)
                for name in key
            ),
            change_type.alias("change"),
            matching_condition_names(change_conditions).alias("changed_columns"),
            before,
            after,
        )
    )


def unkeyed_diff(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between the builds, using a single shuffle."""
    combined = baseline.withColumn("_is_new", lit(False)).unionByName(
        candidate.withColumn("_is_new", lit(True))
    )
    count_diff = col("candidate_count") - col("baseline_count")
    return (
        combined.groupBy(*baseline.columns)
        .agg(
            count_if(~col("_is_new")).alias("baseline_count"),
            count_if("_is_new").alias("candidate_count"),
        )
        .filter(count_diff != 0)
        .withColumn("change", when(count_diff > 0, "added").otherwise("removed"))
    )
