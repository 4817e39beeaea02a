"""Build a generated model's Jinja SQL body from the queries that loaded the legacy target."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tierhouse.functions import dialect, sql_text
from tierhouse.functions.columns import evaluate_once, first_match, let, string_array
from tierhouse.functions.masking import (
    FOLDED_GROUP,
    MASKED_COMMENT,
    SPACE,
    folded,
    rewrite_bottom_up,
    unfold,
    unmask_sql,
    rewrite_if_matches,
)
from tierhouse.functions.naming import choose_materialization
from tierhouse.functions.text import find_all, null_if_empty, replace_all, replace_known
from tierhouse.migration.row_steps import (
    query_with_fields,
    deduplicate_fields,
    apply_row_steps,
)
from tierhouse.sources.registry import Registry

_TARGET = r"(?:[\w${}]++\.)*+(\w++)"
_QUERY = rf"({SPACE}(?:SELECT|WITH)\b.*)"
_WRITE = rf"(?is)\A{SPACE}(?:INSERT|MERGE|TRUNCATE|DELETE)\s++(?:INTO|TABLE|FROM)\s++{_TARGET}"
_CLEAR = rf"(?is)\A{SPACE}(?:TRUNCATE\s++TABLE|DELETE\s++FROM)\s++{_TARGET}(?:\s++\w++)?{SPACE}\z"
_INSERT = rf"(?is)\A{SPACE}INSERT\s++INTO\s++{_TARGET}"
_INSERT_BY_NAME = rf"{_INSERT}\s*+\(([\w\s,]++)\){_QUERY}"
_MERGE = (
    rf"(?is)\A{SPACE}MERGE\s++INTO\s++{_TARGET}(?:\s++(?!USING\b)\w++)?\s++USING\s*+"
)
_MERGE_KEY = (
    r"(?i)\bON\s*+\(\s*+\w++\.(\w++)\s*+=\s*+[\w.]++\s*+\)\s*+WHEN\s++(?:NOT|MATCHED)\b"
)
# The lookahead only runs at letters that can start a keyword ending the select list.
_SELECT_LIST = (
    r"(?is)\bSELECT\b((?:[^EFIUW]++|(?!\b(?:FROM|WHERE|UNION|EXCEPT|INTERSECT)\b).)*+)"
)
_ALL_OF_SUBQUERY = (
    rf"(?i)\A\s*+(?:WITH\s++(\w++)\s++AS\s*+({FOLDED_GROUP})\s*+)?"
    rf"SELECT\s*+\*\s*+FROM\s*+(?:\1\b|({FOLDED_GROUP}))"
    r"(?:\s++(?!WHERE\b|ORDER\b)\w++)?\s*+(?:\z|WHERE\b|ORDER\b)"
)
# A select item's trailing name, quoted or unquoted. Matched on reversed text to avoid a scan.
_REVERSED_FIELD_NAME = (
    r'(?i)\A\s*+(?:"(?=\w+_\d++")|(?!(?:DNE|LLUN)(?!\w))(?=\w++(?<!\d)(?!")))'
    r'(\w+(?=_\d++")|\w++)(?:_\d++")?+(?:\s*+(?:\z|\.)|\s++[^-+*/|])'
)
_KEY_NAME = r"(?:\A|_)(?:key|id)\z"

_OPERAND = rf"""(?!\s)(?!(?:AND|OR|NOT|WHERE|ON|WHEN)\b)(?:[\w.:"']++(?:\s*+{FOLDED_GROUP})?+|{FOLDED_GROUP})"""
_VALUE = rf"{_OPERAND}(?:\s*+[-+*/]\s*+{_OPERAND})*+"
_COMPARES = "(?i)[<>=]|BETWEEN"
_COMPARISON = rf"(?i)(?<![^\s,/]){_VALUE}\s*+(?:[<>=!]++\s*+|BETWEEN\s++{_VALUE}\s++AND\s++){_VALUE}"
_SELF_WATERMARK = r"(?is)\A[^{]*[<>]=?\s*+\(\s*+SELECT\b[^{]*+\{\{ this \}\}"
_IF_INCREMENTAL = "{%% if is_incremental() %%}%s{%% else %%}TRUE{%% endif %%}"
_PARAMETER = r"(?<![\w:]):([a-z_]\w*+)"
_NEW_IDS_FILTER = "%s > (SELECT COALESCE(MAX(%s), 0) FROM {{ this }})"

# An incremental run without date bounds reloads all rows and relies on the upsert by key.
_VARS_WITH_DEFAULTS = {
    ":load_from_date": "{{ var('load_from_date', '0001-01-01') }}",
    ":load_until_date": "{{ var('load_until_date', '9999-12-31') }}",
}


def extract_load_queries(translated: DataFrame, registry: Registry) -> DataFrame:
    """Return the ``loads`` that populate each file's ``model_name``, and its ``skipped_steps``.

    A load is an INSERT or MERGE into the model's table that is not followed by a truncate or full
    delete. In a file with no INSERT or MERGE into that table, each SELECT is a load. Truncating
    before a load is handled by the materialization. Every other statement is skipped and needs
    manual review.
    """
    code, step_no = col("code"), col("step_no")
    select_query = _extract_group(code, rf"(?is)\A{_QUERY}")
    aliased_query = regexp_replace(
        code, _INSERT_BY_NAME, "SELECT $2 FROM ($3) AS renamed ($2)"
    )
    source_query = coalesce(
        _extract_group(code, _INSERT + _QUERY, 2),
        when(code.rlike(_INSERT_BY_NAME), aliased_query),
        when(
            code.rlike(_MERGE),
            _strip_parentheses(
                _extract_group(rewrite_bottom_up(code), f"{_MERGE}({FOLDED_GROUP})", 2)
            ),
        ),
    )
    targets_model = lower(regexp_extract(code, _WRITE, 1)) == col("model_name")
    first_field = get("fields", 0)
    inferred_key = when(first_field.rlike(_KEY_NAME), first_field)
    unique_key = coalesce(lower(_extract_group(code, _MERGE_KEY)), inferred_key)
    template = _add_incremental_guards(_add_jinja_table_refs(col("query"), registry))
    load = struct(
        step_no,
        select_query.isNotNull().alias("is_select"),
        unmask_sql(template, "pieces", dialect.converted).alias("sql"),
        "fields",
        "unique_key",
    )
    statements = (
        translated.withColumn(
            "code", evaluate_once(regexp_replace(code, rf";{SPACE}\z", ""))
        )
        .withColumn(
            "query",
            evaluate_once(coalesce(select_query, when(targets_model, source_query))),
        )
        .withColumn("fields", evaluate_once(_extract_output_fields(col("query"))))
        .withColumn("unique_key", evaluate_once(unique_key))
        .withColumn("subqueries", evaluate_once(sql_text.extract_cte_names("query")))
        .withColumn("load", evaluate_once(when(~col("query").contains(";"), load)))
    )

    def collect_distinct(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(column)))).alias(column)

    files = statements.groupBy("file_path").agg(
        sort_array(collect_list("load")).alias("loads"),
        collect_list(step_no).alias("sql_steps"),
        collect_list(when(targets_model & code.rlike(_CLEAR), step_no)).alias("clears"),
        collect_distinct("open_variables"),
        collect_distinct("review_reasons"),
        collect_distinct("functions_to_deploy"),
        collect_distinct("preserved_functions"),
        collect_distinct("unknown_functions"),
    )
    last_truncate_step = coalesce(array_max("clears"), lit(0))
    writes = F.filter("loads", lambda x: ~x["is_select"])
    effective_writes = F.filter(writes, lambda x: x["step_no"] > last_truncate_step)
    skipped = array_except("sql_steps", concat("loads.step_no", "clears"))
    return (
        files.withColumn(
            "loads", when(size(writes) > 0, effective_writes).otherwise(col("loads"))
        )
        .withColumn("skipped_steps", sort_array(skipped))
        .drop("clears")
    )


def add_model_bodies(drafts: DataFrame) -> DataFrame:
    """Add ``column_names``, ``unique_key``, ``materialization`` and ``body`` to each draft model.

    The loads are combined with UNION ALL, then the file's ``row_steps`` are applied. The unique key
    is the legacy job's merge key, falling back to the first column if it is named like a key.
    """
    first_load = get("loads", 0)
    union_sql = format_string("(\n%s\n)", array_join("loads.sql", "\n) UNION ALL (\n"))
    sql = when(size("loads") > 1, union_sql).otherwise(first_load["sql"])
    query = query_with_fields(
        aggregate("respelt_columns", sql, _use_bronze_column_name),
        coalesce(first_load["fields"], string_array()),
    )
    base_query = let(
        query, lambda q: deduplicate_fields(q, size("respelt_columns") > 0)
    )

    fields = col("query.fields")
    is_key_missing = (size(fields) > 0) & ~array_contains(
        fields, first_load["unique_key"]
    )
    materialization = choose_materialization(col("model_name"), col("source_rows"))
    unique_key_arg = concat(lit("unique_key='"), "unique_key", lit("'"))
    config_args = concat_ws(
        ", ",
        format_string("materialized='%s'", materialization),
        when(materialization == "incremental", unique_key_arg),
        format_string("tags=%s", to_json(array("entity"))),
    )
    return (
        drafts.withColumn(
            "query", evaluate_once(apply_row_steps(base_query, col("row_steps")))
        )
        .withColumn("column_names", col("query.fields"))
        .withColumn("unique_key", when(~is_key_missing, first_load["unique_key"]))
        .withColumn("materialization", materialization)
        .withColumn(
            "body", concat(lit("{{ config("), config_args, lit(") }}\n\n"), "query.sql")
        )
    )


def _extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    return let(regexp_extract(text, pattern, group), null_if_empty)


def _strip_parentheses(group: Column) -> Column:
    return _extract_group(unfold(group), r"(?s)\((.*)\)")


def _use_bronze_column_name(sql: Column, column: Column) -> Column:
    """Rewrite references to a quoted column to use its name in the bronze layer."""
    pattern = format_string(
        r"(?<![\w.])((?i:%s))\.`%s`", column["alias"], column["column_name"]
    )
    return regexp_replace(sql, pattern, format_string("$1.`%s`", column["stored_as"]))


def _extract_output_fields(query: Column) -> Column:
    """Return a query's output field names, or none if ``*`` does not resolve to one subquery."""

    def extract_name(item: Column, index: Column) -> Column:
        raw_name = reverse(regexp_extract(reverse(item), _REVERSED_FIELD_NAME, 1))
        return coalesce(
            let(lower(raw_name), null_if_empty), format_string("field_%d", index)
        )

    def parse_select_list(items: Column) -> Column:
        is_explicit = items.rlike(r"\S") & ~items.rlike(r"\*\s*+(?:,|\z)")
        return when(is_explicit, transform(split(items, ","), extract_name)).otherwise(
            string_array()
        )

    def unwrap_subquery(folded_sql: Column) -> Column:
        subquery = concat(
            *(regexp_extract(folded_sql, _ALL_OF_SUBQUERY, group) for group in (2, 3))
        )
        return rewrite_bottom_up(_strip_parentheses(subquery))

    folded_sql = rewrite_bottom_up(regexp_replace(query, MASKED_COMMENT, " "))
    folded_sql = rewrite_if_matches(folded_sql, _ALL_OF_SUBQUERY, unwrap_subquery)
    return let(regexp_extract(folded_sql, _SELECT_LIST, 1), parse_select_list)


def _add_jinja_table_refs(query: Column, registry: Registry) -> Column:
    """Replace table names with ``source``, ``ref`` or ``this``, except CTEs in ``subqueries``."""
    schemas = [v.mapped_value for v in registry.of_kind("internal") if v.mapped_value]
    qualified = rf"(?<![\w.])(?:{'|'.join(map(re.escape, ['BRONZE', *schemas]))})\."
    unqualified = rf"{sql_text.BEFORE_TABLE}\s++{sql_text.table_prefix_lookahead(registry.table_prefixes)}"

    def to_jinja_tag(match: Column) -> Column:
        table = sql_text.last_word(match)
        keyword = regexp_extract(match, r"\A\w++\s++", 0)
        is_cte = (keyword != "") & array_contains("subqueries", table)
        tags = [
            (lower(table) == col("model_name"), lit("{{ this }}")),
            (
                match.ilike("BRONZE.%"),
                format_string("{{ source('bronze', '%s') }}", table),
            ),
        ]
        ref = format_string("{{ ref('%s') }}", lower(table))
        return when(is_cte, match).otherwise(concat(keyword, first_match(tags, ref)))

    return replace_all(
        query, rf"(?i)(?:{qualified}|{unqualified})\w++(?![.(])", to_jinja_tag
    )


def _add_incremental_guards(query: Column) -> Column:
    """Apply load bounds on incremental runs only, and replace parameters with ``var`` calls.

    A load bound is a comparison with one of the statement's ``load_bounds`` or with a watermark
    from the model's own table. A free-form delta filter becomes a watermark filter on the unique
    key, or TRUE if there is no key.
    """
    key_pattern = concat(lit(r"(?i)(?:\w+\.)?\b"), "unique_key", lit(r"\b"))
    key_in_query = regexp_substr("query", key_pattern)
    new_ids_filter = format_string(_NEW_IDS_FILTER, key_in_query, "unique_key")
    delta_filter = when(key_in_query.isNotNull(), new_ids_filter).otherwise("TRUE")

    def guard_comparison(comparison: Column) -> Column:
        def guard_if_load_bound(text: Column) -> Column:
            has_bound_param = arrays_overlap(find_all(text, _PARAMETER), "load_bounds")
            is_load_bound = has_bound_param | text.rlike(_SELF_WATERMARK)
            guard = folded(format_string(_IF_INCREMENTAL, text))
            return when(is_load_bound & ~text.contains("{%"), guard).otherwise(
                comparison
            )

        return let(unfold(comparison), guard_if_load_bound)

    def add_guards(code: Column) -> Column:
        def guard_all_comparisons(folded_sql: Column) -> Column:
            return replace_all(folded_sql, _COMPARISON, guard_comparison)

        code = replace(code, lit(":delta_filter"), delta_filter)
        return unfold(
            rewrite_bottom_up(
                code,
                lambda sql: rewrite_if_matches(sql, _COMPARES, guard_all_comparisons),
            )
        )

    def add_guards_if_needed(code: Column) -> Column:
        has_self_reference = lower("query").contains(col("model_name"))
        has_watermark = has_self_reference & code.rlike(
            r"(?i)\{\{ this \}\}|:delta_filter"
        )
        return when(
            (size("load_bounds") > 0) | has_watermark, add_guards(code)
        ).otherwise(code)

    query = replace_known(
        let(query, add_guards_if_needed), _PARAMETER, _VARS_WITH_DEFAULTS
    )
    return regexp_replace(query, _PARAMETER, "{{ var('$1') }}")
