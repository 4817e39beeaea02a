"""Plan and generate models from legacy files, and flag what needs manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    stack,
    transform,
)

from tierhouse.functions import naming
from tierhouse.functions.columns import (
    evaluate_once,
    first_match,
    matching_condition_names,
)
from tierhouse.migration.legacy_functions import filter_complete_functions
from tierhouse.migration.model_bodies import extract_load_queries, add_model_bodies
from tierhouse.migration.model_docs import column_types, add_model_documentation
from tierhouse.migration.model_needs import (
    get_column_requirements,
    get_file_requirements,
    get_max_source_rows,
)
from tierhouse.migration.translate import REPORT_COLUMNS, translate_steps
from tierhouse.operators.joins import prepare_lookup, repartition_by_key
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.registry import Registry
from tierhouse.sources.row_counts import get_source_row_counts
from tierhouse.sources.scratch import pinned


def generation_plan(steps: DataFrame, existing: DataFrame) -> DataFrame:
    """Decide whether to create a model for each well-formed file that has a role.

    ``existing`` has one column, the names of the models already built. If several files map to
    the same model, the one whose path sorts first creates it.
    """
    candidates = pinned(_map_files_to_models(steps))
    built_models = existing.toDF("model_name").withColumn("exists", lit(True))
    owners = candidates.groupBy("model_name").agg(F.min("file_path").alias("owner"))
    owner_lookup = prepare_lookup(owners.join(built_models, "model_name", "left"))
    actions = [
        (col("exists"), "skip_existing"),
        (col("file_path") == col("owner"), "create"),
    ]
    return candidates.join(owner_lookup, "model_name").select(
        "file_path",
        "model_name",
        naming.model_path(col("model_name")).alias("model_path"),
        first_match(actions, "skip_duplicate").alias("action"),
    )


def find_defining_files(
    steps: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the first ``file_path`` in sort order for each ``model_name`` not in ``existing``."""
    files = (
        _map_files_to_models(steps)
        .groupBy("model_name")
        .agg(F.min("file_path").alias("file_path"))
    )
    if existing is None:
        return files
    return files.join(existing.toDF("model_name"), "model_name", "anti")


def generate_models(
    steps: DataFrame,
    planned: DataFrame,
    registry: Registry,
    extracts: Extracts,
    translated: DataFrame | None = None,
) -> DataFrame:
    """Generate a body, documentation and tests for each ``planned`` model from its file's steps.

    The body contains the queries that load the file's target and the steps that transform their
    rows, with tables as ``ref`` and ``source`` tags and load bounds guarded by
    ``is_incremental()``. Nothing is dropped silently: ``skipped_steps`` lists the step numbers of
    omitted SQL statements, ``manual_steps`` names omitted steps of other types, and
    ``review_reasons`` summarises what needs manual review.

    ``steps`` is read several times. Without ``translated``, the planned files are translated here.
    """
    planned = repartition_by_key(planned, "file_path")
    catalog = extracts.read("catalog_columns")
    planned_steps = repartition_by_key(steps, "file_path").join(planned, "file_path")
    if translated is None:
        translated = pinned(
            translate_steps(planned_steps, registry, catalog).drop(*REPORT_COLUMNS)
        )
    statements = repartition_by_key(translated, "file_path").join(planned, "file_path")
    drafts = pinned(
        get_file_requirements(
            planned_steps, extracts.read_optional("step_settings"), registry
        )
        .join(extract_load_queries(statements, registry), "file_path", "left")
        .join(
            get_column_requirements(planned_steps, catalog, registry),
            "file_path",
            "left",
        )
    )

    model_sources = drafts.select("model_name", explode("sources"))
    function_name = explode(concat("preserved_functions", "unknown_functions")).alias(
        "function_name"
    )
    defined_functions = filter_complete_functions(
        extracts.read_optional("function_bodies")
    )
    undefined_functions = (
        drafts.select("model_name", function_name)
        .join(defined_functions, "function_name", "anti")
        .groupBy("model_name")
        .agg(sort_array(collect_set("function_name")).alias("undefined_functions"))
    )
    drafts = repartition_by_key(drafts, "model_name")
    for lookup in (
        undefined_functions,
        get_max_source_rows(model_sources, get_source_row_counts(extracts)),
        column_types(catalog),
    ):
        drafts = drafts.join(lookup, "model_name", "left")
    array_cols = [
        (name, dtype) for name, dtype in drafts.dtypes if dtype.startswith("array")
    ]
    drafts = drafts.withColumns(
        {name: coalesce(name, array().cast(t)) for name, t in array_cols}
    )

    review_conditions = {
        "no_query": col("body").isNull(),
        "several_queries": size("loads") > 1,
        "skipped_statement": size("skipped_steps") > 0,
        "no_key": col("unique_key").isNull(),
        "steps_on_unknown_fields": (size("column_names") == 0)
        & (size("row_steps") > 0),
        "translation_blocked": size("open_variables") > 0,
        "translation_needs_review": size("review_reasons") > 0,
    }
    is_select = (size("sql_steps") == 1) & get("loads", 0)["is_select"].eqNullSafe(True)
    return add_model_documentation(add_model_bodies(drafts)).select(
        "model_name",
        naming.model_path(col("model_name")).alias("model_path"),
        "file_path",
        "entity",
        "materialization",
        "unique_key",
        "body",
        "description",
        "columns",
        "tests",
        "properties_yaml",
        "sources",
        "refs",
        (is_select & ~col("reads_own_rows")).alias("is_plain_select"),
        "column_types_needed",
        "lacking_columns",
        "functions_to_deploy",
        array_union("preserved_functions", "unknown_functions").alias(
            "custom_functions"
        ),
        "undefined_functions",
        "skipped_steps",
        "manual_steps",
        matching_condition_names(review_conditions).alias("review_reasons"),
    )


def models_to_nodes(models: DataFrame, tree: str) -> DataFrame:
    """Convert generated models to the repository node schema for validation or comparison."""
    tests = transform("tests", lambda test: test.dropFields("parent", "parent_column"))
    return models.select(
        col("model_name").alias("node_name"),
        lit(tree).alias("tree"),
        lit("model").alias("node_type"),
        array("entity").alias("tags"),
        lit(None).cast("string").alias("materialized_as"),
        "description",
        tests.alias("tests"),
        "body",
    )


def models_to_files(models: DataFrame) -> DataFrame:
    """Return the ``path`` and ``text`` of the SQL and YAML files of each model that has a body."""
    yaml_path = regexp_replace("model_path", r"sql\z", "yml")
    file_rows = stack(lit(2), "model_path", "body", yaml_path, "properties_yaml")
    return models.filter(col("body").isNotNull()).select(
        file_rows.alias("path", "text")
    )


def _map_files_to_models(steps: DataFrame) -> DataFrame:
    name = naming.model_name(naming.file_stem(col("file_path")))
    is_first_row_of_file = col("step_no") <= 1
    valid_files = steps.filter(~col("malformed") & is_first_row_of_file)
    return valid_files.select(
        "file_path", evaluate_once(name).alias("model_name")
    ).dropna()
