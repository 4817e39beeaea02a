"""Run an end-to-end migration, from definition files to validated models, in resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, size

from tierhouse.functions.columns import first_match
from tierhouse.migration.analysis import analyse_files
from tierhouse.migration.estate import Estate
from tierhouse.migration.generate import (
    models_to_nodes,
    find_defining_files,
    generate_models,
)
from tierhouse.migration.lineage import build_table_links
from tierhouse.migration.repository import PRODUCTION, ModelTree
from tierhouse.migration.tables import table_names
from tierhouse.migration.translate import translate_steps
from tierhouse.migration.validation import find_problems, repair_tree
from tierhouse.operators import graph
from tierhouse.operators.joins import union_all
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts

log = logging.getLogger(__name__)

_UNMET_REQUIREMENT_COLUMNS = {
    "missing_column": "lacking_columns",
    "undefined_function": "undefined_functions",
}


@dataclass(frozen=True)
class MigrationRun:
    """A migration whose stages checkpoint their output under the run ID for later stages to read.

    Calling a stage first runs any unfinished upstream stages, so an interrupted run resumes
    when restarted with the same ID.
    """

    estate: Estate
    extracts: Extracts
    warehouse: Warehouse
    run_id: str

    def parsed(self) -> DataFrame:
        """Return the parsed steps of all active files."""
        return self._stage("parsed", self.estate.steps)

    def analysed(self) -> DataFrame:
        """Return each file's variables, tables and complexity."""
        files = self.estate.active_files()
        registry = self.estate.registry
        return self._stage(
            "analysed", lambda: analyse_files(files, self.parsed(), registry)
        )

    def dependencies(self) -> DataFrame:
        """Return each table's build level within its entity's dependency graph."""
        return self._stage("dependencies", lambda: _levels_per_entity(self.analysed()))

    def validation(self) -> DataFrame:
        """Return each entity's migration blockers and ``ready`` flag."""
        return self._stage(
            "validation",
            lambda: _get_entity_readiness(
                self.analysed(), self.dependencies(), self._catalog
            ),
        )

    def translated(self) -> DataFrame:
        """Return the SQL of the files that define new models, in the warehouse's dialect."""

        def translate() -> DataFrame:
            steps = self.parsed().join(self._planned(), "file_path", "semi")
            return translate_steps(steps, self.estate.registry, self._catalog)

        return self._stage("translated", translate)

    def models(self) -> DataFrame:
        """Return the generated models with their bodies, documentation and tests."""

        def generate() -> DataFrame:
            steps = self.parsed()
            planned = self._planned()
            registry = self.estate.registry
            return generate_models(
                steps, planned, registry, self.extracts, self.translated()
            )

        return self._stage("models", generate)

    def additions(self) -> DataFrame:
        """Return the nodes to merge: the repaired new models and the sources they declare."""

        def build_additions() -> DataFrame:
            existing_sources = self._production.nodes.filter(
                col("node_type") == "source"
            )
            tree = ModelTree(
                existing_sources.unionByName(models_to_nodes(self.models(), PRODUCTION))
            )
            return repair_tree(tree).tree.nodes.join(
                existing_sources, "node_name", "anti"
            )

        return self._stage("additions", build_additions)

    def model_problems(self) -> DataFrame:
        """Return the validation problems the new models would have once merged into production."""

        def validate_models() -> DataFrame:
            models = self.models().withColumnRenamed("model_name", "model")
            merged_nodes = self._production.nodes.unionByName(self.additions())
            tree_problems = find_problems(merged_nodes, self._catalog).drop("tree")
            unmet_requirements = (
                models.select("model", lit(problem), explode(column_name)).toDF(
                    *tree_problems.columns
                )
                for problem, column_name in _UNMET_REQUIREMENT_COLUMNS.items()
            )
            return union_all([tree_problems, *unmet_requirements]).join(
                models.select("model", "entity"), "model"
            )

        return self._stage("model_problems", validate_models)

    def summary(self) -> DataFrame:
        """Return each entity's new model counts and merge readiness."""

        def build_summary() -> DataFrame:
            # Analysis and conversion are independent after parsing, so run them concurrently.
            self.parsed()
            run_validation = inheritable_thread_target(self.extracts.spark)(
                self.validation
            )
            with ThreadPoolExecutor(1) as pool:
                readiness_future = pool.submit(run_validation)
                problems = self.model_problems()
            return _get_entity_outcomes(
                readiness_future.result(), self.models(), problems
            )

        return self._stage("summary", build_summary)

    def _planned(self) -> DataFrame:
        return find_defining_files(self.parsed(), self._production.names("model"))

    @property
    def _catalog(self) -> DataFrame:
        return self.extracts.read("catalog_columns")

    @property
    def _production(self) -> ModelTree:
        return ModelTree.load(self.extracts.spark, self.extracts.folder)

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        checkpoint = self.warehouse.report(
            f"migrations/{self.run_id}/{name}", "parquet"
        )
        if checkpoint.exists():
            log.info("stage %s of %s has finished already", name, self.run_id)
        else:
            checkpoint.replace(compute())
        return checkpoint.read()


def _levels_per_entity(files: DataFrame) -> DataFrame:
    levels = graph.levels_by_group(build_table_links(files), "entity")
    return levels.withColumnRenamed("node", "table_name")


def _get_entity_readiness(
    files: DataFrame, levels: DataFrame, catalog: DataFrame
) -> DataFrame:
    source_tables = explode(table_names("tables", access="read", origin="external"))
    required_tables = files.select(
        "entity", source_tables.alias("table_name")
    ).distinct()
    bronze_catalog = catalog.filter(col("layer") == "bronze")
    counts = _count_per_entity(
        file_count=files,
        malformed_files=files.filter("malformed"),
        unresolved_variables=files.select(
            "entity", explode("unresolved_variables")
        ).distinct(),
        missing_tables=required_tables.join(bronze_catalog, "table_name", "anti"),
        blocked_tables=levels.filter(col("level").isNull()),
    )
    blocker_count = sum(
        col(name) for name in counts.columns if name not in ("entity", "file_count")
    )
    status_flags = {"has_cycle": col("blocked_tables") > 0, "ready": blocker_count == 0}
    return counts.withColumns(status_flags).drop("blocked_tables")


def _get_entity_outcomes(
    readiness: DataFrame, models: DataFrame, problems: DataFrame
) -> DataFrame:
    counts = _count_per_entity(
        is_ready=readiness.filter("ready"),
        is_blocked=readiness.filter("NOT ready"),
        model_count=models,
        models_to_review=models.filter(
            size("review_reasons") + size("manual_steps") > 0
        ),
        problem_count=problems,
    )
    outcomes = [
        (col("is_blocked") > 0, "blocked"),
        (col("problem_count") > 0, "failed_validation"),
        (col("models_to_review") > 0, "needs_review"),
        (col("model_count") > 0, "ready_to_merge"),
    ]
    counts = counts.withColumn("outcome", first_match(outcomes, "nothing_to_create"))
    return counts.drop("is_ready", "is_blocked")


def _count_per_entity(**dfs: DataFrame) -> DataFrame:
    """Count the rows of several DataFrames by entity in a single shuffle."""
    tagged_dfs = (
        df.select("entity", lit(name).alias("kind")) for name, df in dfs.items()
    )
    counts = (count_if(col("kind") == name).alias(name) for name in dfs)
    return union_all(tagged_dfs).groupBy("entity").agg(*counts)
