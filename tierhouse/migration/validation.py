"""Validate models before they run and apply automatic fixes where possible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    regexp_replace,
    sort_array,
    when,
)

from tierhouse.functions.columns import map_lookup, string_array
from tierhouse.functions.templates import (
    SOURCE,
    extract_refs,
    extract_sources,
    typo_count,
    strip_template_comments,
    fix_keyword_typos,
)
from tierhouse.functions.text import stripped
from tierhouse.migration.repository import ModelTree
from tierhouse.migration.tables import extract_aliased_columns, missing_columns
from tierhouse.operators.joins import union_all
from tierhouse.sources.scratch import pinned

MAX_FIX_ATTEMPTS = 2

_PROBLEM_BY_NODE_TYPE = {"model": "invalid_ref", "source": "undeclared_source"}


def find_problems(nodes: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Validate each model against its own tree, and its sources against the catalog if given.

    Problems are ``invalid_ref``, ``undeclared_source``, ``absent_table`` and ``empty_body``.
    Every reference starts as a candidate problem; anti joins drop those matching a node or table.
    """
    name_if_empty = when(stripped("body").isNull(), array("node_name"))
    candidates = {
        "invalid_ref": extract_refs("body"),
        "undeclared_source": extract_sources("body"),
        "empty_body": name_if_empty,
    }
    if catalog is not None:
        candidates["absent_table"] = extract_sources("body")
    targets_by_problem = map_from_arrays(
        string_array(candidates), array(*candidates.values())
    )
    valid_targets = nodes.select(
        "tree",
        map_lookup(col("node_type"), _PROBLEM_BY_NODE_TYPE).alias("problem"),
        col("node_name").alias("target_name"),
    )
    problems = (
        nodes.filter(col("node_type") == "model")
        .select(
            "tree", "node_name", explode(targets_by_problem).alias("problem", "targets")
        )
        .withColumn("target_name", explode("targets"))
        .join(valid_targets, valid_targets.columns, "anti")
    )
    if catalog is not None:
        bronze_tables = catalog.filter(col("layer") == "bronze")
        bronze_tables = bronze_tables.selectExpr(
            "'absent_table' AS problem", "table_name AS target_name"
        )
        problems = problems.join(bronze_tables, bronze_tables.columns, "anti")
    return problems.select(
        "tree", col("node_name").alias("model"), "problem", "target_name"
    )


def find_missing_columns(tree: ModelTree, catalog: DataFrame) -> DataFrame:
    """Find referenced source columns that are missing from bronze or differ in case."""
    # Rewrite source tags as legacy table references so the same extraction logic applies.
    sql = regexp_replace(strip_template_comments("body"), SOURCE, r"\${SOURCE}.$2")
    statements = tree.models.select(
        col("node_name").alias("model"), sql.alias("sql_text")
    )
    return missing_columns(extract_aliased_columns(statements, {"SOURCE": ""}), catalog)


def summarize_validation(nodes: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each tree's problem count and verdict, which is ``passed`` if the count is zero."""
    combined = nodes.select("tree").unionByName(problems, allowMissingColumns=True)
    problem_count = count("problem")
    verdict = when(problem_count == 0, "passed").otherwise("failed")
    return combined.groupBy("tree").agg(
        problem_count.alias("problem_count"), verdict.alias("verdict")
    )


@dataclass(frozen=True)
class RepairResult:
    """The repaired tree, the fixes applied, and the remaining problems that need a manual fix."""

    tree: ModelTree
    fixes: DataFrame
    manual: DataFrame


def find_fixes(tree: ModelTree) -> DataFrame:
    """Return models with misspelled keywords or undeclared sources, with their corrected body."""
    undeclared_sources = (
        tree.source_reads()
        .join(tree.names("source").toDF("table_name"), "table_name", "anti")
        .groupBy("node_name")
        .agg(sort_array(collect_list("table_name")).alias("undeclared"))
    )
    return (
        tree.models.withColumn("typo_count", typo_count("body"))
        .join(undeclared_sources, "node_name", "left")
        .filter((col("typo_count") > 0) | col("undeclared").isNotNull())
        .select(
            "node_name",
            fix_keyword_typos("body").alias("fixed_body"),
            "typo_count",
            coalesce("undeclared", string_array()).alias("added_sources"),
            "tree",
        )
    )


def repair_tree(tree: ModelTree) -> RepairResult:
    """Apply automatic fixes and recheck the tree, up to ``MAX_FIX_ATTEMPTS`` times."""
    applied, pending = [], pinned(find_fixes(tree))
    for _ in range(MAX_FIX_ATTEMPTS):
        applied.append(pending)
        tree = _apply_fixes(tree, pending)
        pending = find_fixes(tree)
        if pending.isEmpty():
            break
    return RepairResult(
        tree, union_all(applied).drop("tree"), find_problems(tree.nodes)
    )


def build_source_nodes(source_refs: DataFrame) -> DataFrame:
    """Build a source node for each distinct (table name, tree) pair."""
    description = "Declared automatically because a model reads it."
    attributes = {"node_type": "source", "description": description}
    nodes = source_refs.toDF("node_name", "tree").distinct()
    return nodes.withColumns({name: lit(value) for name, value in attributes.items()})


def _apply_fixes(tree: ModelTree, fixes: DataFrame) -> ModelTree:
    corrected = (
        tree.nodes.join(fixes.select("node_name", "fixed_body"), "node_name", "left")
        .withColumn("body", coalesce("fixed_body", "body"))
        .drop("fixed_body")
    )
    source_nodes = build_source_nodes(fixes.select(explode("added_sources"), "tree"))
    return ModelTree(
        pinned(corrected.unionByName(source_nodes, allowMissingColumns=True))
    )
