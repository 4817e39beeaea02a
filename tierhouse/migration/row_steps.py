"""Translate a file's non-SQL filter, calculate, select and deduplicate steps into SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat_ws,
    format_string,
    get,
    lit,
    lower,
    nullif,
    printf,
    size,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tierhouse.functions.columns import first_match, map_lookup

# Step types whose behaviour is defined by their settings.
ROW_STEP_TYPES = ("Calculator", "FilterRows", "SelectValues", "Unique")

# SQL template per operation. {rows} is the upstream query; other placeholders are required settings.
OPERATION_TEMPLATES = {
    "not_null": "SELECT * FROM {rows} WHERE `{field_a}` IS NOT NULL",
    "at_least": "SELECT * FROM {rows} WHERE `{field_a}` >= {threshold}",
    "add": "SELECT *, `{field_a}` + `{field_b}` AS `{result_field}` FROM {rows}",
    "multiply": "SELECT *, `{field_a}` * `{field_b}` AS `{result_field}` FROM {rows}",
    "copy": "SELECT *, `{field_a}` AS `{result_field}` FROM {rows}",
    "rename": "SELECT * EXCEPT (`{field_a}`), `{field_a}` AS `{result_field}` FROM {rows}",
    "drop": "SELECT * EXCEPT (`{field_a}`) FROM {rows}",
    "unique": "SELECT kept.* FROM (SELECT MAX(STRUCT(*)) AS kept FROM {rows} GROUP BY `{field_a}`)",
}
STEP_SETTINGS = ("field_a", "field_b", "threshold", "result_field")

_APPEND_FIELD_OPERATIONS = ("add", "multiply", "copy")


def is_step_configured(step: Column, sql_words: Column) -> Column:
    """Check that a step has a known operation and valid settings, given its file's SQL words."""
    setting_checks = {
        "field_a": _is_word(step["field_a"])
        & array_contains(sql_words, upper(step["field_a"])),
        "field_b": _is_word(step["field_b"])
        & array_contains(sql_words, upper(step["field_b"])),
        "threshold": step["threshold"].isNotNull(),
        "result_field": _is_word(step["result_field"]),
    }
    is_configured = step["operation"].isin(*OPERATION_TEMPLATES)
    for setting in STEP_SETTINGS:
        required_by = [
            name
            for name, template in OPERATION_TEMPLATES.items()
            if f"{{{setting}}}" in template
        ]
        is_configured &= ~step["operation"].isin(required_by) | setting_checks[setting]
    return coalesce(is_configured, lit(False))


def query_with_fields(sql: Column, fields: Column) -> Column:
    """Build a struct of a query's SQL and its ordered, lowercase field names (none if unknown)."""
    return struct(sql.alias("sql"), fields.alias("fields"))


def deduplicate_fields(query: Column, force_rename: Column) -> Column:
    """Alias fields by position and keep the first occurrence of each name, when required."""
    fields = query["fields"]
    distinct_fields = array_distinct(query["fields"])

    def make_unique_name(name: Column, index: Column) -> Column:
        is_first = array_position(fields, name) == index + 1
        return when(is_first, name).otherwise(format_string("repeated_%d", index + 1))

    aliases = _format_column_list(transform(fields, make_unique_name))
    template = "SELECT %s FROM (\n%s\n) AS named (%s)"
    sql = format_string(
        template, _format_column_list(distinct_fields), query["sql"], aliases
    )
    needs_rewrite = (size(distinct_fields) < size(fields)) | (
        force_rename & (size(fields) > 0)
    )
    return when(needs_rewrite, query_with_fields(sql, distinct_fields)).otherwise(query)


def apply_row_steps(query: Column, steps: Column) -> Column:
    """Wrap a query in one outer SELECT per step. If field names collide, keep the first field."""
    placeholders = {
        setting: f"%{position}$s"
        for position, setting in enumerate(STEP_SETTINGS, start=2)
    }
    formats = {
        name: sql.format(rows="(\n%1$s\n)", **placeholders)
        for name, sql in OPERATION_TEMPLATES.items()
    }

    def apply_step(acc: Column, step: Column) -> Column:
        sql = acc["sql"]
        fields = acc["fields"]
        operation = step["operation"]
        input_field = lower(step["field_a"])
        result_field = lower(step["result_field"])
        wrapped_sql = printf(
            map_lookup(operation, formats), sql, *(step[name] for name in STEP_SETTINGS)
        )

        aliases = transform(
            fields, lambda name: when(name == input_field, result_field).otherwise(name)
        )
        select_items = zip_with(
            fields, aliases, lambda a, b: concat_ws("` AS `", nullif(a, b), b)
        )
        unique_items = F.filter(
            select_items, lambda _, i: array_position(aliases, get(aliases, i)) == i + 1
        )
        rename_sql = format_string(
            "SELECT %s FROM (\n%s\n)", _format_column_list(unique_items), sql
        )

        is_append = operation.isin(*_APPEND_FIELD_OPERATIONS) & (size(fields) > 0)
        is_rename = (operation == "rename") & array_contains(fields, input_field)
        cases = [
            (sql.isNull() | (is_append & array_contains(fields, result_field)), acc),
            (
                is_append,
                query_with_fields(wrapped_sql, array_append(fields, result_field)),
            ),
            (is_rename, query_with_fields(rename_sql, array_distinct(aliases))),
            (
                operation == "drop",
                query_with_fields(wrapped_sql, array_remove(fields, input_field)),
            ),
        ]
        return first_match(cases, query_with_fields(wrapped_sql, fields))

    return aggregate(
        steps, query.cast("struct<sql: string, fields: array<string>>"), apply_step
    )


def _is_word(text: Column) -> Column:
    return text.rlike(r"\A\w++\z")


def _format_column_list(names: Column) -> Column:
    return format_string("`%s`", array_join(names, "`, `"))
