"""Jobs that analyse lineage and dependencies in the legacy ETL estate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.migration import lineage, tables
from tierhouse.migration.estate import Estate
from tierhouse.migration.repository import ModelTree
from tierhouse.operators import graph
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.scratch import pinned


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive table-to-table lineage from all definitions."""
    return lineage.aggregate_table_edges(
        lineage.build_table_links(_load_file_tables(spark, data_dir))
    )


def lineage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's build level across all entities; null if in or downstream of a cycle."""
    edges = lineage.build_table_links(_load_file_tables(spark, data_dir))
    return graph.levels(edges).toDF("table_name", "build_level")


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all circular dependencies between tables, and suggest where to break them."""
    return lineage.suggest_cycle_breaks(
        lineage.build_table_links(_load_file_tables(spark, data_dir))
    )


def migration_execution_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the execution order of each entity's files and save the dependency graph as JSON."""
    execution_order = lineage.compute_execution_order(
        _load_file_tables(spark, data_dir)
    )
    return Warehouse(spark, output_dir).write_report(
        "dependency_graph", execution_order
    )


def missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input tables that are undeclared, have not landed, or have no upstream producer."""
    estate = Estate.load(spark, data_dir)
    return tables.count_missing_sources(
        pinned(tables.get_table_references(estate.steps(), estate.registry)),
        ModelTree.load(spark, data_dir).names("source"),
        Extracts(spark, data_dir).read("catalog_columns"),
    )


def shared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the models used by multiple entities and report whether each already exists."""
    existing_models = ModelTree.load(spark, data_dir).names("model")
    return lineage.find_shared_models(
        _load_model_usage(spark, data_dir), existing_models
    )


def parallel_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split entities into groups that share no unbuilt models and can be migrated in parallel."""
    entities = Estate.load(spark, data_dir).active_files().select("entity").distinct()
    existing_models = ModelTree.load(spark, data_dir).names("model")
    return lineage.find_independent_groups(
        entities, _load_model_usage(spark, data_dir), existing_models
    )


def _load_file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    estate = Estate.load(spark, data_dir)
    return lineage.extract_file_tables(estate.steps(), estate.registry)


def _load_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    estate = Estate.load(spark, data_dir)
    return lineage.get_model_usage(
        tables.get_table_references(estate.steps(), estate.registry)
    )
