"""Jobs that analyse, validate and repair the model repository replacing the legacy ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.naming import VIEW_ROW_LIMIT
from tierhouse.migration.docs_catalog import (
    build_catalog_entries,
    explode_catalog_columns,
)
from tierhouse.migration.lineage import suggest_cycle_breaks
from tierhouse.migration.repository import PRODUCTION, TRIAL, ModelTree
from tierhouse.migration.validation import (
    find_missing_columns,
    find_problems,
    repair_tree,
    summarize_validation,
)
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.row_counts import parse_row_counts
from tierhouse.sources.scratch import pinned


def repo_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model and source inventories, showing consumers and nodes shared between entities."""
    inventory = pinned(ModelTree.load(spark, data_dir).inventory())
    warehouse = Warehouse(spark, output_dir)
    for kind in ("model", "source"):
        warehouse.report(f"{kind}_inventory").replace(
            inventory.filter(col("node_type") == kind)
        )
    return inventory


def warehouse_docs_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the production data catalog, one entry per model or source, and list its columns."""
    catalog = Extracts(spark, data_dir).read("catalog_columns")
    entries = build_catalog_entries(ModelTree.load(spark, data_dir), catalog)
    return explode_catalog_columns(
        Warehouse(spark, output_dir).write_report("catalog", entries)
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's model documentation and test coverage against a 100% target."""
    return ModelTree.load(spark, data_dir).coverage()


def model_test_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tests commonly used for each model role, as conventions for new models."""
    return ModelTree.load(spark, data_dir).test_conventions()


def model_cycles(
    spark: SparkSession, data_dir: str, tree: str = PRODUCTION
) -> DataFrame:
    """Find circular dependencies between models and suggest where to break each cycle."""
    return suggest_cycle_breaks(ModelTree.load(spark, data_dir, tree).edges())


def materialization_plan(
    spark: SparkSession, data_dir: str, view_row_limit: int = VIEW_ROW_LIMIT
) -> DataFrame:
    """Recommend a view, table or incremental materialization for each model, with the reason."""
    lines = (
        Extracts(spark, data_dir)
        .read("landed_lines")
        .filter(col("feed") == "table_counts")
    )
    tree = ModelTree.load(spark, data_dir)
    return tree.materialization_plan(parse_row_counts(lines), view_row_limit)


def migration_static_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Statically validate all models, and write the problems and an overall status per tree."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    nodes = extracts.read("repo_nodes")
    problems = find_problems(nodes, extracts.read("catalog_columns"))
    problems = warehouse.write_report("model_problems", problems)
    warehouse.write_report("model_verdicts", summarize_validation(nodes, problems))
    return problems


def model_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source columns required by models that are missing from bronze or differ in case."""
    catalog = Extracts(spark, data_dir).read("catalog_columns")
    return find_missing_columns(ModelTree.load(spark, data_dir), catalog)


def model_autofix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix keyword typos and declare missing sources; write the tree and pending manual fixes."""
    repaired = repair_tree(ModelTree.load(spark, data_dir))
    warehouse = Warehouse(spark, output_dir)
    warehouse.report("fixed_tree", "parquet").replace(repaired.tree.nodes)
    warehouse.report("manual_fixes").replace(repaired.manual)
    return repaired.fixes


def model_tree_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trial tree with production before deploying it."""
    return ModelTree.load(spark, data_dir).changes_in(
        ModelTree.load(spark, data_dir, TRIAL)
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model blocked by a missing source table, with its lineage depth."""
    catalog = Extracts(spark, data_dir).read("catalog_columns")
    return ModelTree.load(spark, data_dir).downstream_impact(catalog)


def entity_upstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the upstream models and sources that each entity's models transitively depend on."""
    return ModelTree.load(spark, data_dir).upstream_closure()


def downstream_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of models downstream of each node, to rank nodes by criticality."""
    return ModelTree.load(spark, data_dir).criticality()
