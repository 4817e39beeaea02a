"""Table-level and column-level statistics, each computed in a single scan per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tierhouse.operators.joins import union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table, prepend a ``table_name`` column and union the results."""
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def row_count(rows: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return rows.agg(count("*").alias("row_count"))


def exact_profile(rows: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, row count, null count and exact distinct count.

    A separate distinct count per column would expand every row into one full-width copy per column.
    Instead, unpivot each value into a narrow row with one column per data type, so that equal
    values are partially aggregated before the shuffle.
    """
    distinct_types = list(dict.fromkeys(data_type for _, data_type in rows.dtypes))
    unpivoted_columns = [
        "ordinal",
        "is_null",
        *(f"slot_{i}" for i in range(len(distinct_types))),
    ]
    column_metadata = [
        (ordinal, *column) for ordinal, column in enumerate(rows.dtypes, start=1)
    ]
    null_literal, stack_exprs = lit(None), []
    for ordinal, name, data_type in column_metadata:
        values = (
            rows[name] if dtype == data_type else null_literal
            for dtype in distinct_types
        )
        stack_exprs += [lit(ordinal), rows[name].isNull(), *values]
    counts_df = (
        rows.select(
            stack(lit(len(column_metadata)), *stack_exprs).alias(*unpivoted_columns)
        )
        .groupBy(*unpivoted_columns)
        .count()
        .groupBy("ordinal")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    metadata_array = array(*(struct(*map(lit, column)) for column in column_metadata))
    return (
        rows.sparkSession.range(1, numPartitions=1)
        .select(inline(metadata_array).alias("ordinal", "column_name", "data_type"))
        .join(counts_df, "ordinal", "left")
        .select(
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "null_count",
            "distinct_count",
        )
        .fillna(0)
    )


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and its approximate distinct count.

    Each task shuffles only one small HyperLogLog sketch per column.
    """

    def build_stats(name: str) -> Column:
        hashed = when(rows[name].isNotNull(), xxhash64(rows[name]))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(rows[name])).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    return rows.agg(array(*map(build_stats, rows.columns)).alias("all")).select(
        inline("all")
    )
