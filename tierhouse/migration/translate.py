"""Translate each step's SQL to Spark SQL and record the rules applied."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    lower,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tierhouse.functions import dialect
from tierhouse.functions.columns import evaluate_once, first_match, let
from tierhouse.functions.masking import extract_masked_tokens, mask_sql, unmask_sql
from tierhouse.functions.sql_text import (
    COMMENTS,
    LITERAL,
    VARIABLE,
    WHOLE_LITERAL,
    extract_function_calls,
    strip_comments_and_literals,
    extract_variables,
)
from tierhouse.functions.text import any_of, find_all, replace_all
from tierhouse.migration.tables import resolve_columns, get_step_columns
from tierhouse.migration.variables import substitute_variables
from tierhouse.sources.registry import Registry, get_entry, filter_entry_names

# Variables of these kinds differ from run to run, so they become named parameters.
RUN_TIME_KINDS = ("incremental", "process_metadata")

# Translation columns used only for reporting, and those used only for model generation.
REPORT_COLUMNS = ("translated_sql", "rules_applied")
WORKING_COLUMNS = ("code", "pieces", "load_bounds")

_STEP_KEY = ["file_path", "step_no"]


def translate_steps(
    steps: DataFrame, registry: Registry, catalog: DataFrame | None = None
) -> DataFrame:
    """Translate each step that contains SQL. ``steps`` is scanned multiple times.

    Variables become physical names, values or named parameters such as ``:load_from_date``.
    Custom and unknown functions are left unchanged and reported. ``status`` is ``blocked`` if a
    variable is unresolved, ``needs_review`` if there is an unknown function or ``review_reasons``
    is non-empty, and ``translated`` otherwise.

    The column ``catalog`` identifies source date columns. Without it, they are inferred by name.
    """
    function_calls = array_distinct(
        extract_function_calls(
            strip_comments_and_literals("sql_text"), registry.table_prefixes
        )
    )
    statements = registry.with_entries(
        steps.select(*_STEP_KEY, "entity", "sql_text").dropna(subset="sql_text"),
        _STEP_KEY,
        variable=extract_variables("sql_text"),
        function=function_calls,
    )
    tokens = find_all("sql", any_of(*COMMENTS, LITERAL, VARIABLE))
    non_comment_text = array_join(
        F.filter(tokens, lambda token: token.rlike(r"\A['$]")), " "
    )
    functions_to_deploy = filter_entry_names(
        "functions", lambda f: f["needs_deployment"] | (f["kind"] == "expanded")
    )
    legacy_builtins = find_all("code", r"\bLEGACY_[A-Z_]++(?=\()")
    unknown_functions = filter_entry_names(
        "functions", lambda function: function["kind"].isNull()
    )
    load_bounds = filter_entry_names(
        "variables", lambda variable: variable["kind"] == "incremental"
    )
    status_cases = [
        (size("open_variables") > 0, "blocked"),
        (size("review_reasons") + size("unknown_functions") > 0, "needs_review"),
    ]
    sql = substitute_variables(_parameterize_variables("sql_text"))
    is_date = None
    if catalog is not None and _has_inconsistent_date_names(catalog):
        statements = statements.join(
            _resolve_date_columns(steps, catalog, registry), _STEP_KEY, "left"
        )
        is_date = col("is_date")
    translated = with_translation(statements, sql, is_date).select(
        *_STEP_KEY,
        "entity",
        unmask_sql("code", "pieces", dialect.converted).alias("translated_sql"),
        dialect.rules_applied(col("legacy"), map_keys("functions")).alias(
            "rules_applied"
        ),
        "review_reasons",
        array_sort(array_distinct(extract_variables(non_comment_text))).alias(
            "open_variables"
        ),
        filter_entry_names("functions", lambda f: f["kind"] == "preserved").alias(
            "preserved_functions"
        ),
        sort_array(array_union(functions_to_deploy, legacy_builtins)).alias(
            "functions_to_deploy"
        ),
        F.filter(
            unknown_functions, lambda name: ~name.isin(*dialect.SIZED_TYPES)
        ).alias("unknown_functions"),
        "code",
        "pieces",
        transform(load_bounds, _parameter_marker).alias("load_bounds"),
    )
    return translated.withColumn("status", first_match(status_cases, "translated"))


def with_translation(
    df: DataFrame, sql: Column, is_date: Column | None = None
) -> DataFrame:
    """Translate legacy SQL, adding the masked ``code``, its ``pieces`` and ``review_reasons``."""
    masked_sql = (
        mask_sql("sql")
        if is_date is None
        else dialect.annotate_column_types(mask_sql("sql"), is_date)
    )
    annotated_sql = col("noted")
    return (
        df.withColumn("sql", evaluate_once(sql))
        .withColumn("legacy", evaluate_once(masked_sql))
        .withColumn("pieces", evaluate_once(extract_masked_tokens("sql")))
        .withColumn("noted", evaluate_once(_dialect_rewrite_expr()))
        .withColumns(
            {
                "code": dialect.settled(annotated_sql),
                "review_reasons": dialect.find_unsupported_constructs(annotated_sql),
            }
        )
    )


@cache
def _dialect_rewrite_expr() -> Column:
    """Build the dialect rewrite expression. Cached because it takes thousands of JVM calls."""
    return dialect.apply_rewrite_rules(col("legacy"), col("pieces"))


def _is_date_type(type_column: str) -> Column:
    return col(type_column).rlike("(?i)^(?:DATE|TIMESTAMP)")


def _has_inconsistent_date_names(catalog: DataFrame) -> bool:
    """Return whether a type lookup is needed. Most warehouses name date columns consistently."""
    is_mismatch = _is_date_type("data_type") != dialect.is_date_column_name(
        col("column_name")
    )
    return not catalog.filter((col("layer") == "bronze") & is_mismatch).isEmpty()


def _resolve_date_columns(
    steps: DataFrame, catalog: DataFrame, registry: Registry
) -> DataFrame:
    """Build each step's ``is_date`` map, keyed by ``ALIAS.column``, omitting ambiguous columns."""
    qualified_name = concat_ws(".", "alias", "column_name").alias("use")
    return (
        resolve_columns(get_step_columns(steps, registry), catalog)
        .groupBy(*_STEP_KEY, qualified_name)
        .agg(collect_set(_is_date_type("found.data_type")).alias("answers"))
        .filter(size("answers") == 1)
        .groupBy(*_STEP_KEY)
        .agg(collect_list(struct("use", get("answers", 0))).alias("uses"))
        .select(*_STEP_KEY, map_from_entries("uses").alias("is_date"))
    )


def _parameter_marker(name: Column) -> Column:
    return concat(lit(":"), translate(lower(name), ".", "_"))


def _parameterize_variables(sql: str) -> Column:
    """Replace runtime variables with parameter markers, splitting string literals around them."""

    def insert_markers(text: Column, template: str) -> Column:
        def to_marker(reference: Column) -> Column:
            name = regexp_extract(reference, VARIABLE, 1)
            is_run_time = get_entry("variables", name)["kind"].isin(*RUN_TIME_KINDS)
            return when(
                is_run_time, format_string(template, _parameter_marker(name))
            ).otherwise(reference)

        return replace_all(text, VARIABLE, to_marker)

    def format_concatenation(literal: Column, split_literal: Column) -> Column:
        trimmed = regexp_replace(split_literal, r"\A'' \|\| | \|\| ''\z", "")
        parenthesized = when(
            trimmed.contains("||"), format_string("(%s)", trimmed)
        ).otherwise(trimmed)
        return when(split_literal == literal, literal).otherwise(parenthesized)

    def rewrite_token(token: Column) -> Column:
        literal = let(
            insert_markers(token, "' || %s || '"),
            lambda split_literal: format_concatenation(token, split_literal),
        )
        cases = [
            (token.startswith("$"), insert_markers(token, "%s")),
            (token.like("'%${%"), literal),
        ]
        return first_match(cases, token)

    return replace_all(sql, any_of(*COMMENTS, WHOLE_LITERAL, VARIABLE), rewrite_token)
