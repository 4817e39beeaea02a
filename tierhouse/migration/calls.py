"""Analyse function calls in legacy SQL, particularly calls to the code lookup function.

The legacy lookup function returns incorrect labels, so its calls must be found and replaced with
joins to the shared lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    posexplode,
    regexp_extract,
    size,
    transform,
    upper,
    when,
    zip_with,
)

from tierhouse.functions.columns import evaluate_once
from tierhouse.functions.sql_text import (
    COLUMN,
    COMMENTS,
    LITERAL,
    CALL_LOOKAHEAD,
    VARIABLE,
    extract_function_calls,
    strip_comments_and_literals,
)
from tierhouse.functions.text import (
    any_of,
    find_all,
    null_if_empty,
    replace_by_position,
)
from tierhouse.sources.registry import Registry

_ARGUMENTS = rf"\(\s*+({COLUMN})\s*+,\s*+([0-9]{{1,9}})\s*+\)"
_LOOKUP_CALL_OR_TABLE = (
    rf"(?i)(?:{VARIABLE}\.|(?<!\w))ENUM_LABEL{CALL_LOOKAHEAD}(?:\s*+{_ARGUMENTS})?"
)
_REWRITABLE = "(?i)" + any_of(
    *COMMENTS,
    LITERAL,
    rf"DWH(?<![\w.]DWH)\.SILVER\.ENUM_LABEL\(\s*+({COLUMN})\s*+,\s*+4\s*+\)",
)


def get_registered_functions(registry: Registry) -> DataFrame:
    """Return the registry's functions as ``function_name``, ``kind`` and ``needs_deployment``."""
    functions = registry.entries("function")
    return functions.select(
        col("entry_name").alias("function_name"), "kind", "needs_deployment"
    )


def calls(steps: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per call: ``file_path``, ``entity``, ``step_no`` and ``function_name``."""
    names = extract_function_calls(
        strip_comments_and_literals("sql_text"), registry.table_prefixes
    )
    return steps.select(
        "file_path", "entity", "step_no", explode(names).alias("function_name")
    )


def classify_functions(functions: DataFrame, registry: Registry) -> DataFrame:
    """Add each function's ``kind`` (default ``unknown``) and ``needs_deployment`` flag."""
    joined = functions.join(get_registered_functions(registry), "function_name", "left")
    return joined.fillna({"kind": "unknown", "needs_deployment": False})


def build_function_inventory(steps: DataFrame, registry: Registry) -> DataFrame:
    """Count the calls, files and entities for each called function."""
    per_entity = (
        calls(steps, registry)
        .groupBy("function_name", "entity")
        .agg(
            count("*").alias("call_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )
    counts = per_entity.groupBy("function_name").agg(
        F.sum("call_count").alias("call_count"),
        F.sum("file_count").alias("file_count"),
        count("*").alias("entity_count"),
    )
    return classify_functions(counts, registry).select(
        "function_name", "kind", "needs_deployment", *counts.columns[1:]
    )


def list_function_prerequisites(steps: DataFrame, registry: Registry) -> DataFrame:
    """List each entity's functions that need a ``deploy``, ``expand`` or ``classify`` action."""
    per_entity = calls(steps, registry).groupBy("entity", "function_name")
    usage = per_entity.agg(
        count_distinct("file_path").alias("file_count"),
        F.min("file_path").alias("first_file"),
    )
    action = (
        when(col("needs_deployment"), "deploy")
        .when(col("kind") == "expanded", "expand")
        .when(col("kind") == "unknown", "classify")
    )
    return (
        classify_functions(usage, registry)
        .select(*usage.columns, action.alias("action"))
        .dropna()
    )


def find_lookup_call_sites(steps: DataFrame) -> DataFrame:
    """List all code lookup calls. A simple call takes a plain column and a literal language id."""
    matches = find_all(strip_comments_and_literals("sql_text"), _LOOKUP_CALL_OR_TABLE)
    lookup_calls = F.filter(matches, lambda match: ~match.startswith("$"))
    column, language = (
        null_if_empty(regexp_extract("call", _ARGUMENTS, n)) for n in (1, 2)
    )
    return steps.select(
        "file_path", "step_no", posexplode(lookup_calls).alias("index", "call")
    ).select(
        "file_path",
        "step_no",
        (col("index") + 1).alias("call_no"),
        column.isNotNull().alias("is_simple"),
        upper(column).alias("code_column"),
        language.cast("bigint").alias("language_id"),
    )


def rewrite_lookup_calls(steps: DataFrame) -> DataFrame:
    """Replace fully qualified calls for language id 4 with labels from the shared lookup table.

    Each distinct column in a step gets its own table alias (``e1``, ``e2``, ...), and
    ``joins_to_add`` holds the corresponding join clauses. Steps without such a call are dropped.
    """
    # Comments and literals also match, with an empty capture group, so calls in them are skipped.
    matched_columns = transform(find_all("sql_text", _REWRITABLE, 1), upper)
    call_columns = array_remove("found", "")

    def build_replacement(match: Column, column: Column) -> Column:
        label = format_string("e%d.label", array_position("columns", column))
        return when(column == "", match).otherwise(label)

    def build_join_clause(column: Column, index: Column) -> Column:
        template = "LEFT JOIN enum_translations e%1$d ON %2$s = e%1$d.enum_id"
        return format_string(template, index + 1, column)

    replacements = zip_with(
        find_all("sql_text", _REWRITABLE), "found", build_replacement
    )
    return (
        steps.select(
            "file_path",
            "step_no",
            "sql_text",
            evaluate_once(matched_columns).alias("found"),
        )
        .filter(size(call_columns) > 0)
        .withColumn("columns", array_distinct(call_columns))
        .select(
            "file_path",
            "step_no",
            replace_by_position("sql_text", _REWRITABLE, replacements).alias(
                "rewritten_sql"
            ),
            transform("columns", build_join_clause).alias("joins_to_add"),
            size(call_columns).alias("replaced_calls"),
        )
    )
