"""Build the data catalog: every model and source with its description, columns, types and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    lower,
    sort_array,
    struct,
    upper,
    when,
)

from tierhouse.functions.columns import string_array
from tierhouse.migration.repository import ModelTree


def build_catalog_entries(tree: ModelTree, catalog: DataFrame) -> DataFrame:
    """Build one catalog entry per node, with ``columns`` sorted by ordinal position.

    A column's ``state`` is ``stored``, or ``tested_only`` if a test references it but no stored
    column matches case-insensitively. Sources resolve to bronze, and models to any other layer.
    """
    join_keys = ["table_name", "is_bronze"]
    nodes = tree.nodes.select(
        "node_name",
        upper("node_name").alias("table_name"),
        (col("node_type") == "source").alias("is_bronze"),
    )
    stored_cols = (
        catalog.withColumn("is_bronze", col("layer") == "bronze")
        .groupBy(*join_keys, "column_name")
        .agg(F.min("ordinal").alias("ordinal"), F.min("data_type").alias("data_type"))
        .join(nodes, join_keys)
        .withColumn("lower_name", lower("column_name"))
    )
    tested_cols = (
        tree.nodes.select("node_name", inline("tests"))
        .dropna()
        .groupBy("node_name", lower("column_name").alias("lower_name"))
        .agg(sort_array(collect_set("test_type")).alias("tests"))
    )
    column_struct = struct(
        "ordinal",
        coalesce("column_name", "lower_name").alias("column_name"),
        when(col("column_name").isNull(), "tested_only")
        .otherwise("stored")
        .alias("state"),
        "data_type",
        coalesce("tests", string_array()).alias("tests"),
    )
    columns = stored_cols.join(
        tested_cols, ["node_name", "lower_name"], "full"
    ).groupBy("node_name")
    columns = columns.agg(sort_array(collect_list(column_struct)).alias("columns"))
    node_metadata = tree.nodes.select("node_name", "node_type", "description")
    return node_metadata.join(columns, "node_name", "left")


def explode_catalog_columns(entries: DataFrame) -> DataFrame:
    """Return one row per entry and column. Entries without columns get one ``not_stored`` row."""
    return entries.select("*", inline_outer("columns")).select(
        "node_name",
        "column_name",
        "node_type",
        "description",
        coalesce("state", lit("not_stored")).alias("state"),
        "ordinal",
        "data_type",
        coalesce("tests", string_array()).alias("tests"),
    )
