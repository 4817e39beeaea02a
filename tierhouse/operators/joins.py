"""Helpers for lookup joins and DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from tierhouse.sources import files
from tierhouse.sources.scratch import write_intermediate

BROADCAST_LIMIT_SETTING = "spark.tierhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare the right side of a join whose left side is large and may be skewed.

    The lookup is materialized uncompressed, so its size is measured rather than estimated. If it
    fits the broadcast limit it is broadcast, which avoids shuffling the left side. Otherwise the
    join shuffles and adaptive query execution (AQE) splits skewed partitions across tasks. AQE can
    do that against a materialized table, but not against an aggregate on the join key. A
    projection of a stored table that already exceeds the limit is returned without being copied.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    if _stored_bytes(df) > limit:
        return df
    path = write_intermediate(df, **_UNCOMPRESSED_OPTIONS)
    lookup = spark.read.schema(df.schema).parquet(path)
    return broadcast(lookup) if files.size_in_bytes(spark, path) <= limit else lookup


def is_broadcast(lookup: DataFrame) -> bool:
    """Return whether a result of ``prepare_lookup`` has a broadcast hint."""
    return lookup._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a join key before CPU-heavy work on small data, such as rewriting text.

    AQE coalesces partitions by size and would otherwise run all the work in one task. The join
    reuses this partitioning, so it needs no extra shuffle.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def pack_group_key(*key_cols: str) -> Column:
    """Pack the join keys into a ``key`` struct, for a ``groupBy`` directly after the join.

    Spark optimizes a skewed join only if the next aggregate does not reuse its partitioning.
    """
    return struct(*key_cols).alias("key")


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``key_cols`` between two aliased DataFrames."""
    conditions = (
        col(f"{left_alias}.{c}").eqNullSafe(col(f"{right_alias}.{c}")) for c in key_cols
    )
    return reduce(lambda a, b: a & b, conditions)


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality.

    IDs increase over time and changes mostly affect recent ones, so the scan is first pruned to
    the key range of ``other``.
    """
    leading_key = col(key_cols[0])
    min_key, max_key = other.agg(F.min(leading_key), F.max(leading_key)).first()
    if isinstance(min_key, int):
        df = df.filter(leading_key.between(min_key, max_key) | leading_key.isNull())
    return df.alias("a").join(
        other.select(*key_cols).alias("b"),
        null_safe_join_condition("a", "b", key_cols),
        "semi",
    )


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return df.alias("a").join(
        other.select(*key_cols).alias("b"),
        null_safe_join_condition("a", "b", key_cols),
        "anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _stored_bytes(df: DataFrame) -> int:
    """Return the size on disk if ``df`` only selects columns of a stored table, otherwise 0."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    if source.nodeName() != "LogicalRelation" or not plan.outputSet().subsetOf(
        source.outputSet()
    ):
        return 0
    return int(str(plan.stats().sizeInBytes()))
