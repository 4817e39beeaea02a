"""Jobs that convert legacy definitions into models, stage by stage or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.lease.rules import read_code_tables
from tierhouse.migration.estate import Estate
from tierhouse.migration.generate import (
    models_to_files,
    find_defining_files,
    generate_models,
    generation_plan,
)
from tierhouse.migration.repository import TRIAL, ModelTree
from tierhouse.migration.run import MigrationRun
from tierhouse.migration.staging_build import StagingBuild, unpivot_models
from tierhouse.migration.translate import WORKING_COLUMNS, translate_steps
from tierhouse.migration.trial import diff_trial_models, build_trial_tree
from tierhouse.migration.validation import find_problems, summarize_validation
from tierhouse.plans.context import FIRST_RUN, RunContext
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.row_counts import get_source_row_counts
from tierhouse.sources.scratch import pinned
from tierhouse.sources.text_files import write_text_files


def migration_translate_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Translate each step's SQL to Spark SQL and save it with applied rewrites and open issues."""
    estate = Estate.load(spark, data_dir)
    translated_steps = translate_steps(pinned(estate.steps()), estate.registry).drop(
        *WORKING_COLUMNS
    )
    return Warehouse(spark, output_dir).write_report("translated_sql", translated_steps)


def migration_generation_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each file to its target model and path, skipping models that already exist."""
    existing_models = ModelTree.load(spark, data_dir).names("model")
    plan = generation_plan(Estate.load(spark, data_dir).steps(), existing_models)
    return Warehouse(spark, output_dir).write_report("generation_plan", plan)


def migration_generate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Generate and save the SQL, documentation and data tests for each new model.

    If ``models_dir`` is set, also write them there as files for ``run_sql_project``.
    """
    estate = Estate.load(spark, data_dir)
    steps = pinned(estate.steps())
    defining_files = find_defining_files(
        steps, ModelTree.load(spark, data_dir).names("model")
    )
    models = generate_models(
        steps, defining_files, estate.registry, Extracts(spark, data_dir)
    )
    models = Warehouse(spark, output_dir).write_report("generated_models", models)
    if models_dir:
        write_text_files(models_to_files(models), models_dir)
    return models


def migration_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions_dir: str | None = None,
    entity: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Check one or all entities for migration blockers.

    Pass the ``run_id`` and ``output_dir`` of a stopped run to resume after its last completed stage.
    """
    return _create_migration_run(
        spark, data_dir, output_dir, definitions_dir, entity, run_id
    ).validation()


def migration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions_dir: str | None = None,
    entity: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Migrate one or all entities: parse, analyse, order, translate, generate and validate.

    Returns the outcome for each entity. Resumes a stopped run or a readiness run with the same
    ``run_id`` and ``output_dir``.
    """
    return _create_migration_run(
        spark, data_dir, output_dir, definitions_dir, entity, run_id
    ).summary()


def migration_trial_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions_dir: str | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Regenerate models for one or all entities in a trial copy and diff them against production.

    The trial model tree and its validation results are written to the ``trial`` environment.
    Production is not modified.
    """
    estate = Estate.load(spark, data_dir, definitions_dir)
    extracts = Extracts(spark, data_dir)
    prod_tree = ModelTree.load(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, TRIAL)
    steps = pinned((estate.of_entity(entity) if entity else estate).steps())
    models = generate_models(
        steps, find_defining_files(steps), estate.registry, extracts
    )
    models = warehouse.report("models", "parquet").replace(models).read()
    nodes = (
        warehouse.report("tree", "parquet")
        .replace(build_trial_tree(prod_tree, models))
        .read()
    )
    problems = find_problems(nodes, extracts.read("catalog_columns"))
    problems = warehouse.write_report("problems", problems)
    warehouse.write_report("verdict", summarize_validation(nodes, problems))
    return diff_trial_models(
        prod_tree, ModelTree(nodes), models, get_source_row_counts(extracts)
    )


def migrated_staging_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions_dir: str | None = None,
    run: RunContext = FIRST_RUN,
) -> DataFrame:
    """Build the migrated staging models from the landed data and return their values unpivoted.

    The ``staging_build`` and ``validation`` reports list skipped or failed models, and models
    with duplicate or missing keys.
    """
    extracts = Extracts(spark, data_dir)
    read_code_tables(extracts).deploy_label_function()
    extracts.read("exchange_rates").createOrReplaceTempView("exchange_rates")
    estate = Estate.load(spark, data_dir, definitions_dir)
    models = StagingBuild(estate, extracts, Warehouse(spark, output_dir), run).build()
    return unpivot_models(spark, models)


def _create_migration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    definitions_dir: str | None,
    entity: str | None,
    run_id: str | None,
) -> MigrationRun:
    estate = Estate.load(spark, data_dir, definitions_dir)
    return MigrationRun(
        estate.of_entity(entity) if entity else estate,
        Extracts(spark, data_dir),
        Warehouse(spark, output_dir),
        f"{run_id or RunContext().run_id}/{entity or 'all-entities'}",
    )
