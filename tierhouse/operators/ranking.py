"""Row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from tierhouse.operators.joins import null_safe_join_condition
from tierhouse.sources.scratch import pinned


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, numbered within each partition, and offset by the counts of the preceding partitions.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned = pinned(partitioned)
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .count()
        .select(group_col, "_range", (running_count - col("count")).alias("_offset"))
    )
    position = row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("_position", position)
        .alias("ranged")
        .join(
            offsets.alias("offsets"),
            null_safe_join_condition("ranged", "offsets", [group_col, "_range"]),
        )
        .select(
            *(f"ranged.{column}" for column in df.columns),
            (col("_offset") + col("_position")).alias(output_col),
        )
    )
