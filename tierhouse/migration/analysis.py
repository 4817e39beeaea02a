"""Analyse individual ETL files for complexity, load strategy and near-duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tierhouse.functions.columns import evaluate_once, first_match
from tierhouse.functions.sql_text import (
    extract_function_calls,
    strip_comments_and_literals,
    join_count,
    extract_variables,
    extract_words,
)
from tierhouse.migration.tables import collect_step_tables, table_names
from tierhouse.operators.similarity import find_similar_pairs
from tierhouse.sources.registry import Registry, filter_entry_names
from tierhouse.sources.scratch import pinned

# Files with at least this many joins need manual review before they are merged.
JOIN_REVIEW_THRESHOLD = 25

# Effort points per step, join, call and variable, and the minimum score for each rating.
EFFORT_POINTS = {"step_count": 1, "join_count": 3, "call_count": 1, "variable_count": 1}
MEDIUM_FROM, HIGH_FROM = 20, 50

# Maps each flag column to the variable that legacy SQL uses to filter an incremental load.
INCREMENTAL_LOAD_MARKERS = {
    "uses_date_from": "LOAD_FROM_DATE",
    "uses_date_until": "LOAD_UNTIL_DATE",
    "uses_delta_filter": "DELTA_FILTER",
}


def analyse_files(files: DataFrame, steps: DataFrame, registry: Registry) -> DataFrame:
    """Compute counts, ``tables``, unresolved variables and a complexity rating for each file."""
    code = strip_comments_and_literals(coalesce("sql_text", lit("")))
    step_stats = steps.groupBy("file_path", "entity", "malformed").agg(
        count_if(col("step_no") > 0).alias("step_count"),
        F.sum(join_count(code)).alias("join_count"),
        F.sum(size(extract_function_calls(code, registry.table_prefixes))).alias(
            "call_count"
        ),
        collect_step_tables(registry).alias("tables"),
    )
    file_variables = registry.with_entries(
        files, ["file_path"], variable=extract_variables("content")
    )
    variable_stats = file_variables.select(
        "file_path",
        size("variables").cast("bigint").alias("variable_count"),
        filter_entry_names("variables", isnull).alias("unresolved_variables"),
    )
    needs_review = col("join_count") >= JOIN_REVIEW_THRESHOLD
    effort = sum(col(count_col) * points for count_col, points in EFFORT_POINTS.items())
    ratings = [
        (needs_review | (effort >= HIGH_FROM), "high"),
        (effort >= MEDIUM_FROM, "medium"),
    ]
    return step_stats.join(variable_stats, "file_path").select(
        "*",
        *(
            size(table_names("tables", layer=layer))
            .cast("bigint")
            .alias(f"{layer}_tables")
            for layer in ("bronze", "silver", "gold")
        ),
        needs_review.alias("needs_review"),
        first_match(ratings, "low").alias("complexity"),
    )


def infer_load_strategies(steps: DataFrame, registry: Registry) -> DataFrame:
    """Infer the target load strategy for each file that appears to load incrementally."""
    variables = extract_variables(
        strip_comments_and_literals(coalesce("sql_text", lit("")))
    )
    load_flags = steps.groupBy("file_path").agg(
        *(
            bool_or(array_contains(variables, name)).alias(flag)
            for flag, name in INCREMENTAL_LOAD_MARKERS.items()
        ),
        collect_step_tables(registry).alias("tables"),
    )
    sources, targets = (
        table_names("tables", access=access) for access in ("read", "write")
    )
    uses_date_from, uses_date_until, uses_delta_filter = map(
        col, INCREMENTAL_LOAD_MARKERS
    )
    loads_by_id = uses_delta_filter | col("reads_own_target")
    strategies = [
        (uses_date_until, "merge_by_key"),
        (uses_date_from & loads_by_id, "combined"),
        (uses_date_from, "delta_by_date"),
        (loads_by_id, "delta_by_id"),
    ]
    return (
        load_flags.withColumn("reads_own_target", arrays_overlap(sources, targets))
        .withColumn("strategy", first_match(strategies))
        .filter(uses_date_from | uses_date_until | loads_by_id)
        .drop("tables")
    )


def find_similar_files(steps: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of near-duplicate files by comparing three-word shingles of their SQL.

    Files with identical shingle sets are first deduplicated into one group, identified by its
    smallest path, so exact copies add no cost to the similarity join.
    """

    def hash_shingle(index: Column) -> Column:
        return xxhash64(*(col("words")[index + offset] for offset in range(3)))

    shingles = transform(sequence(lit(0), size("words") - 3), hash_shingle)
    shingle_set = sort_array(array_distinct(flatten(collect_list(shingles))))
    groups = pinned(
        steps.select(
            "file_path",
            evaluate_once(extract_words(strip_comments_and_literals("sql_text"))).alias(
                "words"
            ),
        )
        .filter(size("words") >= 3)
        .groupBy("file_path")
        .agg(shingle_set.alias("items"))
        .groupBy("items")
        .agg(F.min("file_path").alias("id"), count("*").alias("files"))
    )
    group_sizes = groups.select("id", "files")
    return (
        find_similar_pairs(groups, threshold)
        .toDF("path_a", "path_b", "similarity")
        .join(group_sizes.toDF("path_a", "files_a"), "path_a")
        .join(group_sizes.toDF("path_b", "files_b"), "path_b")
        .select("path_a", "path_b", "files_a", "files_b", "similarity")
    )
