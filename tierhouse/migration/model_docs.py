"""Build the documentation and data tests for generated models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    replace,
    struct,
    transform,
    try_element_at,
    when,
)

from tierhouse.functions.naming import map_model_role
from tierhouse.functions.templates import extract_inputs
from tierhouse.functions.text import find_all, null_if_empty

# Capture groups: the dimension, its alias, the foreign key column and the dimension's key.
_DIMENSION_JOIN = r"(?i)\{\{ ref\('(d_\w++)'\) \}\}\s++(\w++)\s++ON\s++\w++\.(\w++)\s*+=\s*+\2\.(\w++)"


def column_types(catalog: DataFrame) -> DataFrame:
    """Return a ``column_types`` map for each silver and gold table (``model_name``)."""
    columns = (
        catalog.filter(col("layer") != "bronze")
        .groupBy(
            lower("table_name").alias("model_name"), lower("column_name").alias("name")
        )
        .agg(F.min("data_type").alias("data_type"))
    )
    type_map = map_from_entries(collect_list(struct("name", "data_type")))
    return columns.groupBy("model_name").agg(type_map.alias("column_types"))


def add_model_documentation(models: DataFrame) -> DataFrame:
    """Add ``description``, ``columns`` and ``tests``, and render them as ``properties_yaml``."""

    def with_data_type(name: Column) -> Column:
        data_type = try_element_at("column_types", name)
        return struct(name.alias("name"), data_type.alias("data_type"))

    inputs = null_if_empty(array_join(array_sort(extract_inputs("body")), ", "))
    description = concat_ws(
        " ",
        map_model_role(col("model_name"), lambda role: role.name.capitalize()),
        format_string("model of %s, migrated from %s.", "entity", "file_path"),
        concat(lit("Reads "), inputs, lit(".")),
    )
    columns = transform(array_distinct("column_names"), with_data_type)
    properties = {
        "description": description,
        "columns": columns,
        "tests": _build_column_tests(),
    }
    return models.withColumns(properties).withColumn(
        "properties_yaml", _render_properties_yaml()
    )


def _build_column_tests() -> Column:
    """Build tests for the unique key and each selected column used as a dimension join key."""
    null_string = lit(None).cast("string")

    def make_test(
        test_type: str,
        column: Column,
        parent: Column = null_string,
        parent_column: Column = null_string,
    ) -> Column:
        return struct(
            lit(test_type).alias("test_type"),
            column.alias("column_name"),
            parent.alias("parent"),
            parent_column.alias("parent_column"),
        )

    def make_relationship_test(join: Column) -> Column:
        args = (
            lower(regexp_extract(join, _DIMENSION_JOIN, group)) for group in (3, 1, 4)
        )
        return make_test("relationships", *args)

    key_tests = array(
        make_test("unique", col("unique_key")), make_test("not_null", col("unique_key"))
    )
    joins = find_all(coalesce("body", lit("")), _DIMENSION_JOIN)
    tests = array_union(key_tests, transform(joins, make_relationship_test))
    return F.filter(
        tests, lambda test: array_contains("column_names", test["column_name"])
    )


def _render_properties_yaml() -> Column:
    """Render the documentation and tests as the model's YAML properties file."""

    def render_test(test: Column) -> Column:
        parent = test["parent"]
        key = test["parent_column"]
        target = format_string(": {to: \"ref('%s')\", field: %s}", parent, key)
        return concat_ws("", test["test_type"], when(parent.isNotNull(), target))

    def render_column(column: Column) -> Column:
        column_tests = F.filter(
            "tests", lambda test: test["column_name"] == column["name"]
        )
        tests_yaml = null_if_empty(
            array_join(transform(column_tests, render_test), "\n          - ")
        )
        return concat_ws(
            "\n",
            concat(lit("      - name: "), _quote_yaml_string(column["name"])),
            concat(lit("        data_type: "), _quote_yaml_string(column["data_type"])),
            concat(lit("        tests:\n          - "), tests_yaml),
        )

    return concat_ws(
        "\n",
        lit("models:"),
        concat(lit("  - name: "), _quote_yaml_string(col("model_name"))),
        concat(lit("    description: "), _quote_yaml_string(col("description"))),
        lit("    columns:"),
        transform("columns", render_column),
    )


def _quote_yaml_string(text: Column) -> Column:
    return concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
