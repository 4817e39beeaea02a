"""Derive each legacy file's model requirements: inputs, source columns and non-SQL steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tierhouse.functions.columns import evaluate_once
from tierhouse.functions.sql_text import strip_comments_and_literals, extract_words
from tierhouse.migration.row_steps import (
    ROW_STEP_TYPES,
    STEP_SETTINGS,
    is_step_configured,
)
from tierhouse.migration.tables import (
    get_required_columns,
    resolve_columns,
    step_tables,
    table_names,
)
from tierhouse.sources.registry import Registry

# Step types that only read, write, sort or orchestrate. Others may modify rows outside the SQL.
AUTO_MIGRATED_STEP_TYPES = (
    "TableInput TableOutput InsertUpdate SortRows SQL TRANS SPECIAL SUCCESS".split()
)


def get_file_requirements(
    steps: DataFrame, settings: DataFrame, registry: Registry
) -> DataFrame:
    """Return the ``sources``, ``refs``, ``row_steps`` and ``manual_steps`` of each file.

    ``steps`` must include the file's ``model_name``. A step's type is listed in ``manual_steps`` if
    the type is unknown, its settings are incomplete, or it writes a table other than the model's.
    """
    step_type = coalesce("step_type", lit("unknown"))
    is_row_step = step_type.isin(*ROW_STEP_TYPES)
    other_outputs = array_remove(
        table_names("tables", access="write"), upper("model_name")
    )
    is_manual = ~(is_row_step | step_type.isin(AUTO_MIGRATED_STEP_TYPES)) | (
        size(other_outputs) > 0
    )
    row_step = struct("step_no", "step_type", "operation", *STEP_SETTINGS)
    sql_words = array_distinct(extract_words(strip_comments_and_literals("sql_text")))
    files = (
        steps.withColumn("tables", evaluate_once(step_tables(registry)))
        .withColumn("words", sql_words)
        .join(settings, ["file_path", "step_no"], "left")
        .groupBy("file_path", "entity", "model_name")
        .agg(
            flatten(collect_list("tables")).alias("tables"),
            flatten(collect_list("words")).alias("words"),
            sort_array(collect_list(when(is_row_step, row_step))).alias("row_steps"),
            collect_set(when(is_manual, step_type)).alias("manual_steps"),
        )
    )
    outputs = table_names("tables", access="write")
    inputs = array_except(table_names("tables", access="read"), outputs)
    sources = array_except(
        table_names("tables", access="read", origin="external"), outputs
    )
    unconfigured_types = F.filter(
        "row_steps", lambda step: ~is_step_configured(step, col("words"))
    )["step_type"]
    return files.select(
        "file_path",
        "entity",
        "model_name",
        sort_array(sources).alias("sources"),
        sort_array(transform(array_except(inputs, sources), lower)).alias("refs"),
        arrays_overlap(table_names("tables", access="read"), outputs).alias(
            "reads_own_rows"
        ),
        F.filter(
            "row_steps", lambda step: is_step_configured(step, col("words"))
        ).alias("row_steps"),
        sort_array(array_union("manual_steps", unconfigured_types)).alias(
            "manual_steps"
        ),
    )


def get_column_requirements(
    steps: DataFrame, catalog: DataFrame, registry: Registry
) -> DataFrame:
    """Resolve the source columns that each file references against the bronze tables.

    Returns ``lacking_columns``, ``column_types_needed`` and ``respelt_columns`` (columns stored
    under a different name in bronze).
    """
    column_name = col("column_name")
    resolved = col("found")
    missing_column = when(resolved.isNull(), concat_ws(".", "table_name", column_name))
    data_type = when(resolved.isNotNull(), coalesce("found.data_type", lit("unknown")))
    is_renamed = resolved["stored_as"] != resolved["column_name"]
    renamed_column = when(is_renamed, struct("alias", "column_name", "found.stored_as"))
    return (
        resolve_columns(get_required_columns(steps, registry), catalog)
        .groupBy("file_path")
        .agg(
            sort_array(collect_set(missing_column)).alias("lacking_columns"),
            sort_array(collect_set(data_type)).alias("column_types_needed"),
            sort_array(collect_set(renamed_column)).alias("respelt_columns"),
        )
    )


def get_max_source_rows(model_sources: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return the maximum ``source_rows`` across the tables that each ``model_name`` reads."""
    source_sizes = model_sources.toDF("model_name", "table_name").join(
        row_counts, "table_name"
    )
    return source_sizes.groupBy("model_name").agg(
        F.max("source_rows").alias("source_rows")
    )
