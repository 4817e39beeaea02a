"""Usage counts, resolution and name suggestions for ``${NAME}`` variables in ETL files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tierhouse.functions.columns import evaluate_once, first_match, let
from tierhouse.functions.sql_text import VARIABLE, extract_variables
from tierhouse.functions.text import find_all, replace_all
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.registry import Registry, get_entry, filter_entry_names
from tierhouse.sources.scratch import pinned

# Maximum size of the context window on each side of a variable, in tokens and in characters.
CONTEXT_TOKENS, CONTEXT_CHARACTERS = 3, 32

_NAMES_PER_BLOCK = 1_000
_TOKEN_PATTERN = r"&[a-z]++;|[a-z]++|[0-9]++|[^\sa-z0-9]"


def count_uses_per_file(files: DataFrame) -> DataFrame:
    """Count each variable's occurrences anywhere in each file's raw content."""
    use_count = size("names") - size(array_remove("names", col("variable")))
    return (
        files.select(
            "file_path",
            "entity",
            evaluate_once(extract_variables("content")).alias("names"),
        )
        .withColumn("variable", explode(array_distinct("names")))
        .select(
            "variable",
            "file_path",
            "entity",
            use_count.cast("bigint").alias("use_count"),
        )
    )


def add_file_counts(uses: DataFrame) -> DataFrame:
    """Add ``file_count``, the number of files that use each row's variable."""
    file_counts = uses.groupBy("variable").agg(count("*").alias("file_count"))
    return uses.join(prepare_lookup(file_counts), "variable")


def resolve_variables(uses: DataFrame, registry: Registry) -> DataFrame:
    """Return the registry mapping and usage counts for every used or registered variable."""
    usage = uses.groupBy("variable").agg(
        F.sum("use_count").alias("use_count"),
        count("*").alias("file_count"),
        count_distinct("entity").alias("entity_count"),
    )
    registered = registry.entries("variable").withColumn("variable", col("entry_name"))
    return registered.join(usage, "variable", "full").select(
        "variable",
        when(col("entry_name").isNull(), "unresolved")
        .otherwise(col("kind"))
        .alias("kind"),
        "mapped_value",
        "layer",
        *(coalesce(column, lit(0)).alias(column) for column in usage.columns[1:]),
    )


def suggest_variable_names(
    files: DataFrame, registry: Registry, top_k: int = 3
) -> DataFrame:
    """Rank the registered names most similar to each unknown variable.

    The score is 1 minus the case-insensitive Levenshtein distance divided by the longer length.
    Registered names are searched in blocks, and each block's ``top_k`` matches are then merged.
    """
    registered = registry.entries("variable").selectExpr(
        "entry_name AS variable", "mapped_value"
    )
    num_blocks = registered.count() // _NAMES_PER_BLOCK + 1
    block_id = pmod(F.hash("variable"), lit(num_blocks)).alias("block")
    candidates_by_block = registered.groupBy(block_id).agg(
        collect_list(struct("*")).alias("known")
    )

    def score_candidate(candidate: Column) -> Column:
        left = upper("variable")
        right = upper(candidate["variable"])
        distance = levenshtein(left, right) / greatest(length(left), length(right))
        return struct(distance.alias("gap"), candidate.alias("known"))

    def take_top_k(matches: Column) -> Column:
        return F.slice(sort_array(matches), 1, top_k)

    return (
        files.select(explode(extract_variables("content")).alias("variable"))
        .distinct()
        .join(registered, "variable", "anti")
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(prepare_lookup(candidates_by_block), "block")
        .groupBy("variable")
        .agg(
            take_top_k(
                flatten(collect_list(take_top_k(transform("known", score_candidate))))
            ).alias("matches")
        )
        .select("variable", posexplode("matches").alias("index", "match"))
        .select(
            "variable",
            (col("index") + 1).alias("suggestion_rank"),
            col("match.known.variable").alias("suggestion"),
            "match.known.mapped_value",
            (1 - col("match.gap")).alias("score"),
        )
    )


def substitute_variables(sql: Column | str) -> Column:
    """Substitute values from the row's ``variables`` and map source tables to bronze names."""

    def resolve_reference(reference: Column) -> Column:
        def build_replacement(entry: Column) -> Column:
            value = entry["mapped_value"]
            is_schema = reference.endswith(".")
            bronze_prefix = concat(lit("BRONZE."), value, lit("_"))
            cases = [
                (is_schema & (entry["kind"] == "external"), bronze_prefix),
                (is_schema, concat(value, lit("."))),
            ]
            return coalesce(first_match(cases, value), reference)

        return let(
            get_entry("variables", regexp_extract(reference, VARIABLE, 1)),
            build_replacement,
        )

    return replace_all(sql, rf"{VARIABLE}\.?", resolve_reference)


def substitute_in_steps(steps: DataFrame, registry: Registry) -> DataFrame:
    """Return each step's SQL after substitution, along with its unresolved variables."""
    key = ["file_path", "step_no"]
    statements = pinned(steps.select(*key, "sql_text").dropna(subset="sql_text"))
    return registry.with_entries(
        statements, key, variable=extract_variables("sql_text")
    ).select(
        *key,
        substitute_variables("sql_text").alias("resolved_sql"),
        filter_entry_names(
            "variables", lambda entry: entry["mapped_value"].isNull()
        ).alias("open_variables"),
    )


def extract_usage_features(files: DataFrame) -> DataFrame:
    """Extract the surrounding tokens as features for each variable in each file.

    The text is split on every variable, so variable names never leak into the features.
    """

    def extract_context(name: Column, index: Column) -> Column:
        before = F.right(col("pieces")[index], lit(CONTEXT_CHARACTERS))
        after = F.left(col("pieces")[index + 1], lit(CONTEXT_CHARACTERS))
        context_features = _positional_tokens(
            "-", reverse(_tokenize(before))
        ), _positional_tokens("+", _tokenize(after))
        return struct(
            name.alias("variable"), concat(*context_features).alias("features")
        )

    return (
        files.withColumn("pieces", evaluate_once(split("content", VARIABLE, -1)))
        .select(
            "file_path",
            inline(transform(extract_variables("content"), extract_context)),
        )
        .groupBy("file_path", "variable")
        .agg(flatten(collect_set("features")).alias("features"))
    )


def _tokenize(text: Column) -> Column:
    return find_all(lower(text), _TOKEN_PATTERN)


def _positional_tokens(direction: str, tokens: Column) -> Column:
    """Prefix the first tokens with their position, e.g. ``+0 .`` for a dot following a variable."""
    nearest = F.slice(tokens, 1, CONTEXT_TOKENS)
    return transform(
        nearest, lambda token, index: concat(lit(direction), index, lit(" "), token)
    )
