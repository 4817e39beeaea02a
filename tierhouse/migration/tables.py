"""Extract the tables and columns that ETL steps use, and find those missing from the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    crc32,
    explode,
    flatten,
    format_string,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tierhouse.functions import sql_text
from tierhouse.functions.columns import (
    evaluate_once,
    first_match,
    map_lookup,
    matching_condition_names,
)
from tierhouse.operators.joins import prepare_lookup, union_all
from tierhouse.sources.registry import Registry


def step_tables(registry: Registry) -> Column:
    """Return a parsed step's table references: ``access``, ``table_name``, ``layer``, ``origin``.

    Layer and origin come from the schema variable, falling back to the table name prefix.
    """
    schemas = registry.of_kind("external", "internal")
    prefixes = [
        (p.upper(), v) for v in registry.of_kind("internal") for p in v.table_prefixes
    ]

    def classify_table(table: Column) -> Column:
        variable, name = table["variable"], table["name"]
        prefix_match = first_match(
            (name.startswith(prefix), v.name) for prefix, v in prefixes
        )
        schema_variable = when(
            variable.isin([v.name for v in schemas]), variable
        ).otherwise(prefix_match)
        return struct(
            table["access"].alias("access"),
            concat_ws("", map_lookup(variable, registry.source_prefixes), name).alias(
                "table_name"
            ),
            map_lookup(schema_variable, {v.name: v.layer for v in schemas}).alias(
                "layer"
            ),
            map_lookup(schema_variable, {v.name: v.kind for v in schemas}).alias(
                "origin"
            ),
        )

    output_table = struct(
        lit("write").alias("access"),
        regexp_extract("output_schema", rf"\A{sql_text.VARIABLE}\z", 1).alias(
            "variable"
        ),
        upper("output_table").alias("name"),
    )
    stripped_sql = sql_text.strip_comments_and_literals(coalesce("sql_text", lit("")))
    references = array_append(
        sql_text.extract_tables(stripped_sql, registry.table_prefixes), output_table
    )
    return transform(
        F.filter(references, lambda table: table["name"].isNotNull()), classify_table
    )


def collect_step_tables(registry: Registry) -> Column:
    """Aggregate the ``step_tables`` of a file's steps into a single array."""
    return flatten(collect_list(step_tables(registry)))


def table_names(tables: Column | str, **filters: str) -> Column:
    """Return the distinct names in ``step_tables`` matching ``filters``, e.g. ``layer="gold"``."""
    for field, value in filters.items():
        tables = _filter_by_field(tables, field, value)
    return array_distinct(tables["table_name"])


def get_table_references(steps: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per file and distinct table reference."""
    return steps.select("file_path", "entity", inline(step_tables(registry))).distinct()


def get_bronze_tables(catalog: DataFrame) -> DataFrame:
    """Return each distinct ``table_name`` in the bronze layer."""
    return catalog.filter(col("layer") == "bronze").select("table_name").distinct()


def count_missing_sources(
    references: DataFrame, declared_sources: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count each entity's files that read an undeclared, absent or never-written table.

    ``declared_sources`` has a single column of source names. ``references`` is scanned twice.
    """
    is_read = col("access") == "read"
    tables_by_flag = {
        "is_declared": declared_sources.toDF("table_name"),
        "is_landed": get_bronze_tables(catalog),
        "is_written": references.filter(~is_read).select("table_name"),
    }
    table_flags = (
        union_all(
            df.withColumn("fact", lit(flag)) for flag, df in tables_by_flag.items()
        )
        .groupBy("table_name")
        .agg(
            *(
                F.max(when(col("fact") == flag, True)).alias(flag)
                for flag in tables_by_flag
            )
        )
    )
    is_external = col("origin") == "external"
    is_internal = col("origin") == "internal"
    problems = {
        "undeclared": is_external & col("is_declared").isNull(),
        "absent": is_external & col("is_landed").isNull(),
        "no_producer": is_internal & col("is_written").isNull(),
    }
    return (
        references.filter(is_read)
        .join(prepare_lookup(table_flags), "table_name", "left")
        .withColumn("problem", explode(matching_condition_names(problems)))
        .groupBy("entity", "table_name", "problem")
        .agg(count_distinct("file_path").alias("file_count"))
    )


def get_required_columns(steps: DataFrame, registry: Registry) -> DataFrame:
    """Return the alias-qualified source columns that each file reads, including duplicates."""
    return get_step_columns(steps, registry).drop("step_no")


def get_step_columns(steps: DataFrame, registry: Registry) -> DataFrame:
    """Return the alias-qualified source columns that each step reads."""
    prefixes = {
        v.name: "" for v in registry.of_kind("external")
    } | registry.source_prefixes
    statements = steps.select("file_path", "step_no", "sql_text")
    return extract_aliased_columns(statements, prefixes)


def extract_aliased_columns(
    statements: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """Explode ``sql_text`` into one row per ``alias``, ``table_name`` and ``column_name`` it reads.

    The other columns form the statement key. Only tables whose variable is in ``prefixes`` are kept.
    """
    key_columns = statements.drop("sql_text").columns
    null_string = lit(None).cast("string")

    def build_reference(
        alias: Column, table: Column = null_string, column: Column = null_string
    ) -> Column:
        return struct(
            alias.alias("alias"), table.alias("table"), column.alias("column")
        )

    def to_table_reference(match: Column) -> Column:
        return build_reference(
            match["alias"],
            concat(map_lookup(match["variable"], prefixes), match["name"]),
        )

    def to_column_reference(match: Column) -> Column:
        return build_reference(match["alias"], column=match["column"])

    tables = transform(sql_text.extract_table_aliases("code"), to_table_reference)
    columns = transform(sql_text.extract_qualified_columns("code"), to_column_reference)
    return (
        statements.withColumn(
            "code", evaluate_once(sql_text.strip_comments_and_literals("sql_text"))
        )
        .withColumn(
            "sources", evaluate_once(F.filter(tables, lambda t: t["table"].isNotNull()))
        )
        .filter(size("sources") > 0)
        .select(*key_columns, inline(concat("sources", columns)))
        .groupBy(*key_columns, "alias")
        .agg(
            collect_set("table").alias("tables"), collect_set("column").alias("columns")
        )
        .withColumn("table_name", explode("tables"))
        .select(
            *key_columns, "alias", "table_name", explode("columns").alias("column_name")
        )
    )


def get_bronze_columns(catalog: DataFrame) -> DataFrame:
    """Return the ``ordinal``, ``data_type`` and ``stored_as`` name of each distinct bronze column.

    Spark cannot distinguish column names that differ only in case. The name that sorts first is
    kept as is, and each other variant is suffixed with its CRC32 checksum.
    """
    name = col("column_name")
    is_canonical = name == F.min(name).over(
        Window.partitionBy("table_name", upper(name))
    )
    suffixed_name = format_string("%s_%08x", name, crc32(name))
    return (
        catalog.filter(col("layer") == "bronze")
        .groupBy("table_name", "column_name")
        .agg(F.min("ordinal").alias("ordinal"), F.min("data_type").alias("data_type"))
        .withColumn("stored_as", when(is_canonical, name).otherwise(suffixed_name))
    )


def resolve_columns(required_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the required columns of bronze tables, with the catalog match (or null) in ``found``.

    Prefers an exact match, falling back to the case-insensitive match that sorts first.
    """
    column_struct = struct("column_name", "data_type", "stored_as")
    schemas = get_bronze_columns(catalog).groupBy("table_name")
    schemas = prepare_lookup(
        schemas.agg(sort_array(collect_list(column_struct)).alias("stored"))
    )

    def find_stored_column(predicate: Callable[[Column], Column]) -> Column:
        return get(
            F.filter("stored", lambda column: predicate(column["column_name"])), 0
        )

    name = col("column_name")
    resolved = coalesce(
        find_stored_column(lambda candidate: candidate == name),
        find_stored_column(lambda candidate: upper(candidate) == upper(name)),
    )
    return required_df.join(schemas, "table_name").withColumn(
        "found", evaluate_once(resolved)
    )


def missing_columns(required_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return required columns that are missing from an existing bronze table or differ in case."""
    case_variants = (
        catalog.filter(col("layer") == "bronze")
        .groupBy("table_name", upper("column_name").alias("folded"))
        .agg(collect_set("column_name").alias("spellings"))
    )
    is_missing = col("spellings").isNull()
    return (
        required_df.join(
            prepare_lookup(get_bronze_tables(catalog)), "table_name", "semi"
        )
        .withColumn("folded", upper("column_name"))
        .join(prepare_lookup(case_variants), ["table_name", "folded"], "left")
        .filter(is_missing | ~array_contains("spellings", col("column_name")))
        .select(
            *required_df.drop("alias").columns,
            when(is_missing, "missing").otherwise("wrong_case").alias("problem"),
            array_min("spellings").alias("stored_as"),
        )
        .distinct()
    )


def _filter_by_field(tables: Column | str, field: str, value: str) -> Column:
    return F.filter(tables, lambda table: table[field] == value)
