"""The target warehouse's repository of models and declared sources, in one or more trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from tierhouse.functions.columns import first_match, string_array
from tierhouse.functions.naming import STAGING, VIEW_ROW_LIMIT, map_model_role
from tierhouse.functions.templates import extract_inputs, extract_sources
from tierhouse.functions.text import stripped
from tierhouse.migration.tables import get_bronze_tables
from tierhouse.operators import graph
from tierhouse.operators.diff import keyed_diff
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.scratch import pinned

PRODUCTION, TRIAL = "prod", "trial"
UNTAGGED = "(untagged)"

_SIGNED_LINE = "struct<line: string, sign: int>"


@dataclass(frozen=True)
class ModelTree:
    """The models and sources of a single tree, with one row per ``node_name``."""

    nodes: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, tree: str = PRODUCTION
    ) -> ModelTree:
        """Load the named tree from the extracts."""
        return cls(
            Extracts(spark, data_dir).read("repo_nodes").filter(col("tree") == tree)
        )

    @property
    def models(self) -> DataFrame:
        """The tree's model nodes."""
        return self.nodes.filter(col("node_type") == "model")

    def names(self, node_type: str) -> DataFrame:
        """Return the names of all nodes of the given type (``model`` or ``source``)."""
        return self.nodes.filter(col("node_type") == node_type).select("node_name")

    def edges(self) -> DataFrame:
        """Return an edge from each input (``src``), even if undefined, to its model (``dst``)."""
        src = explode(extract_inputs("body")).alias("src")
        return self.models.select(src, col("node_name").alias("dst"))

    def source_reads(self) -> DataFrame:
        """Return one row per model (``node_name``) and source that it reads (``table_name``)."""
        return self.models.select(
            "node_name", explode(extract_sources("body")).alias("table_name")
        )

    def inventory(self) -> DataFrame:
        """Return each node's layer and its input, reader and entity counts."""
        is_model = col("node_type") == "model"
        nodes = pinned(
            self.nodes.select(
                "node_name",
                "node_type",
                _entity_tags().alias("entities"),
                extract_inputs(when(is_model, col("body"))).alias("inputs"),
            )
        )
        reader_counts = (
            nodes.select(explode("inputs").alias("node_name"))
            .groupBy("node_name")
            .count()
        )
        node_and_inputs = array_append("inputs", col("node_name"))
        entity_counts = (
            nodes.withColumn("entity", explode("entities"))
            .select(explode(node_and_inputs).alias("node_name"), "entity")
            .groupBy("node_name")
            .agg(count_distinct("entity").alias("served"))
        )
        layer = map_model_role(col("node_name"), lambda role: role.layer)
        return (
            nodes.join(reader_counts, "node_name", "left")
            .join(entity_counts, "node_name", "left")
            .fillna(0)
            .select(
                "node_name",
                "node_type",
                when(col("node_type") == "source", "bronze")
                .otherwise(layer)
                .alias("layer"),
                size("inputs").cast("bigint").alias("input_count"),
                col("count").alias("reader_count"),
                col("served").alias("entity_count"),
                (col("served") > 1).alias("is_shared"),
            )
        )

    def coverage(self) -> DataFrame:
        """Report each entity's documentation and test coverage against a target of all models."""
        counts = (
            self.models.select(
                explode_outer(_entity_tags()).alias("entity"),
                stripped("description").isNotNull().alias("is_documented"),
                coalesce(array_size(_distinct_tests()), lit(0)).alias("tests"),
            )
            .fillna({"entity": UNTAGGED})
            .groupBy("entity")
            .agg(
                count("*").alias("model_count"),
                count_if("is_documented").alias("documented_count"),
                count_if(col("tests") > 0).alias("tested_count"),
                F.sum("tests").alias("test_count"),
            )
        )
        is_complete = least("documented_count", "tested_count") == col("model_count")
        return counts.withColumn("meets_targets", is_complete)

    def test_conventions(self) -> DataFrame:
        """Return the share of each role's models that have each test type on each column.

        New models should follow these repository conventions.
        """
        role = map_model_role(col("node_name"), lambda role: role.name, "other").alias(
            "role"
        )
        # Safe to broadcast: at most five rows, one per role.
        role_counts = self.models.groupBy(role).count()
        return (
            self.models.select(role, inline(_distinct_tests()))
            .groupBy("role", "test_type", "column_name")
            .agg(count("*").alias("model_count"))
            .join(broadcast(role_counts), "role")
            .withColumn("share", col("model_count") / col("count"))
            .drop("count")
        )

    def materialization_plan(
        self, row_counts: DataFrame, view_row_limit: int = VIEW_ROW_LIMIT
    ) -> DataFrame:
        """Choose each model's materialization from its override, role or source size.

        A staging model with no override and no source row counts is left ``undecided``.
        """
        table_sizes = row_counts.groupBy(col("bronze_table").alias("table_name")).max(
            "row_count"
        )
        models = (
            self.models.withColumn("table_name", explode_outer(extract_sources("body")))
            .join(
                prepare_lookup(table_sizes.toDF("table_name", "rows")),
                "table_name",
                "left",
            )
            .groupBy("node_name", "materialized_as")
            .agg(F.max("rows").alias("source_rows"))
        )
        name = col("node_name")
        source_rows = col("source_rows")
        is_staging = name.startswith(STAGING.model_prefix)
        by_size = when(source_rows > view_row_limit, "table").when(
            source_rows.isNotNull(), "view"
        )
        choices = {
            "override": col("materialized_as"),
            "role": when(
                ~is_staging, map_model_role(name, lambda role: role.materialization)
            ),
            "size": when(is_staging, by_size),
        }
        reasons = ((choice.isNotNull(), reason) for reason, choice in choices.items())
        return models.select(
            name,
            source_rows,
            coalesce(*choices.values()).alias("materialization"),
            first_match(reasons, "undecided").alias("reason"),
        )

    def downstream_impact(self, catalog: DataFrame) -> DataFrame:
        """Return the models downstream of each source missing from bronze, with their distance."""
        edges = pinned(self.edges())
        source_tables = self.source_reads().select("table_name").distinct()
        missing_sources = source_tables.join(
            get_bronze_tables(catalog), "table_name", "anti"
        ).toDF("src")
        direct_readers = edges.join(
            prepare_lookup(missing_sources), "src", "semi"
        ).toDF("origin", "node")
        return graph.distances(direct_readers, edges).select(
            col("origin").alias("missing_table"),
            col("node").alias("model"),
            (col("distance") + 1).alias("distance"),
        )

    def upstream_closure(self) -> DataFrame:
        """Return the transitive dependencies of each entity's models, with shortest distances."""
        entity_models = self.models.select(explode(_entity_tags()), "node_name").toDF(
            "origin", "node"
        )
        upstream_nodes = graph.distances(entity_models, self.edges().toDF("dst", "src"))
        return (
            upstream_nodes.toDF("entity", "node_name", "distance")
            .join(self.nodes.select("node_name", "node_type"), "node_name", "left")
            .fillna({"node_type": "unknown"})
            .select("entity", "node_name", "node_type", "distance")
        )

    def criticality(self) -> DataFrame:
        """Return each node's direct reader count and estimated number of downstream models."""
        edges = pinned(self.edges().filter(col("src") != col("dst")))
        reader_counts = edges.groupBy("src").count().toDF("node_name", "direct_readers")
        reach = graph.reach_estimates(edges).toDF("node_name", "reach_estimate")
        names = self.nodes.select("node_name")
        return (
            names.join(reader_counts, "node_name", "left")
            .join(reach, "node_name", "left")
            .fillna(0)
        )

    def changes_in(self, candidate: ModelTree) -> DataFrame:
        """Return the nodes added, removed or changed in ``candidate``, with line change counts.

        The line diff counts duplicates but ignores order and empty lines.
        """
        changed_nodes = keyed_diff(
            self.nodes.drop("tree"), candidate.nodes.drop("tree"), ["node_name"]
        )

        def split_signed_lines(body_column: str, sign: int) -> Column:
            non_empty_lines = array_remove(
                split(coalesce(body_column, lit("")), "\n"), ""
            )
            return transform(
                non_empty_lines, lambda line: struct(line, lit(sign)).cast(_SIGNED_LINE)
            )

        group_keys = ("node_name", "change", "changed_columns")
        line_delta = col("surplus")
        signed_lines = concat(
            split_signed_lines("after.body", 1), split_signed_lines("before.body", -1)
        )
        return (
            changed_nodes.select(*group_keys, inline_outer(signed_lines))
            .groupBy(*group_keys, "line")
            .agg(F.sum("sign").alias("surplus"))
            .groupBy(*group_keys)
            .agg(
                F.sum(greatest(line_delta, lit(0))).alias("lines_added"),
                F.sum(greatest(-line_delta, lit(0))).alias("lines_removed"),
            )
            .withColumnRenamed("changed_columns", "changed_fields")
        )


def _distinct_tests() -> Column:
    return array_distinct(F.filter("tests", lambda test: test["test_type"].isNotNull()))


def _entity_tags() -> Column:
    return array_except(coalesce("tags", string_array()), string_array([None]))
