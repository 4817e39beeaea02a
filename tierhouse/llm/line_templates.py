"""Boilerplate line detection by mining recurring templates with a fixed-depth parse tree.

Like log messages, footers and notices repeat with a different date, name or number, so they are
parsed the same way (based on He et al., "Drain", 2017):

1. Obvious variables (URLs and tokens containing a digit or an at-sign) are masked with a wildcard.
2. Each line is routed to a leaf by its token count and then by its leading tokens.
3. Within the leaf, a line's most frequent tokens are its constants and the rest are generalised.
   Using counts instead of pairwise comparisons makes this order-independent. A small leaf is
   aggregated in a single task, while a large one is distributed across all tasks.
4. Lines are dropped if their template recurs across documents. A long passage does not recur by
   chance, so it has a lower document frequency threshold than a short line.

The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tierhouse.llm.corpus import document_key, text_or_empty, join_document_results
from tierhouse.operators.joins import prepare_lookup
from tierhouse.sources.scratch import pinned

_WILDCARD = "<*>"
_VALUE_HINT_PATTERN = "[0-9@/]"
_VALUE_TOKEN = r"(?<!\S)(?:[^\s0-9@]*+[0-9@]|https?://)\S*"
# Fewer shared tokens than this can match by chance, so shorter lines must match on every token.
_MIN_CONSTANT_TOKENS = 4
# A leaf and the minimum document frequency at which its lines count as recurring.
_LEAF_KEY = ["leaf", "min_holders"]
# A cell is a token at a position. The field comes first because it decides most sort comparisons.
_CELL_KEY = ["field", "position", "leaf"]
# A leaf above either limit is too large for one task. These limits do not affect the results.
_SMALL_LEAF_LINES = 2_000
_SMALL_LEAF_TOKENS = 500_000


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and classifying templates as boilerplate.

    Attributes:
        leading_tokens: Number of tree levels below the token count level.
        similarity: Fraction of a line's tokens that stay constant in its template.
        min_documents: Number of distinct texts a template must appear in to count as recurring.
        passage_tokens: Token count above which a line is a passage. A passage shared by fewer than
            ``min_documents`` is kept in the first and removed from the others. A document made up
            mostly of such passages keeps them, so it can still be detected as a near-duplicate.
        spare_originals: Whether a document keeps its first-occurrence lines when they make up most
            of its text. Otherwise every document in a near-duplicate group would lose that text.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 3
    spare_originals: bool = True
    passage_tokens: int = 50


def strip_template_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each ``row`` with its boilerplate-free ``text``, ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and may be any length. Blank lines and line order are preserved,
    and a text with no dropped lines is returned unchanged, including null. Exact duplicates and
    duplicate rows count as one document and lose the same lines. A template's first occurrence is
    in the smallest ``doc_id``, nulls first, with ties broken by text hash. All input columns are
    kept in the ``row`` struct regardless of their names. Empty input returns empty output.
    """
    # Parsed twice rather than materialised, so only the tokens of candidate leaves are written.
    lines = _parse_lines(documents, config)
    is_first = col("is_first_holder")
    is_boilerplate = col("is_boilerplate")
    recurring_lines = _find_recurring_lines(lines, config).filter(
        is_boilerplate | ~is_first
    )
    document_matches = recurring_lines.groupBy(
        struct("doc_id", "text_hash").alias("key")
    ).agg(
        collect_list(when(is_boilerplate, col("line_no"))).alias("recurring"),
        collect_list(when(is_first, col("line_no"))).alias("first_held"),
        F.sum(when(is_first, col("line_bytes"))).alias("first_held_bytes"),
        collect_list(when(~is_boilerplate, col("line_no"))).alias("quoted"),
        F.sum(when(~is_boilerplate, col("line_bytes"))).alias("quoted_bytes"),
    )

    half_text_bytes = octet_length("row.text") / 2
    empty_array = array().cast("array<int>")
    is_original = col("first_held_bytes") > half_text_bytes
    boilerplate_indices = when(
        is_original & lit(config.spare_originals),
        array_except("recurring", "first_held"),
    ).otherwise(coalesce("recurring", empty_array))
    quoted_indices = when(
        col("quoted_bytes") <= half_text_bytes, col("quoted")
    ).otherwise(empty_array)
    dropped_indices = concat(boilerplate_indices, quoted_indices)
    annotated = join_document_results(documents, document_matches).select(
        "row",
        dropped_indices.alias("dropped"),
        split(text_or_empty("row.text"), "\n").alias("lines"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return annotated.select(
        "row",
        when(size("dropped") > 0, cleaned_text)
        .otherwise(col("row.text"))
        .alias("text"),
        when(col("row.text") != "", size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def drop_template_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Strip boilerplate from ``text`` and drop documents that contain only boilerplate.

    The columns are unchanged. If ``n_chars`` is present, it is recomputed for modified texts.
    """
    is_changed = col("n_dropped") > 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    # A filter would be pushed down below the projection that rebuilds the text, computing it twice.
    output_rows = when(~is_changed, array("row")).when(
        col("text").rlike(r"\S"), array(updated_row)
    )
    return strip_template_lines(documents, config).select(inline(output_rows))


def _parse_lines(documents: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute each line's ``leaf`` and ``fields`` (token hashes). No text is passed downstream."""
    line = col("line")
    tokens = col("tokens")
    token_count = size("tokens")
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = documents.select(document_key(), "text").select("key.*", exploded_lines)
    masked = when(
        line.rlike(_VALUE_HINT_PATTERN), regexp_replace(line, _VALUE_TOKEN, _WILDCARD)
    ).otherwise(line)
    # Most lines separate their tokens with single spaces and can be split without a regex.
    has_irregular_whitespace = line.rlike(r"[\t\x0B\f\r]") | concat(
        lit(" "), line, lit(" ")
    ).contains("  ")
    split_tokens = when(
        has_irregular_whitespace, array_remove(split(masked, r"\s+"), "")
    )
    split_tokens = split_tokens.otherwise(split(masked, " "))
    lines = lines.filter(line.rlike(r"\S")).withColumn("tokens", split_tokens)

    # A line of mostly values has no template, so it shares a leaf only with its exact duplicates.
    has_values = array_contains(tokens, _WILDCARD)
    is_mostly_values = has_values & (
        size(array_remove(tokens, _WILDCARD)) * 2 < token_count
    )
    leading_tokens = F.slice(tokens, 1, config.leading_tokens)
    min_doc_frequency = least(
        when(token_count > config.passage_tokens, 2), lit(config.min_documents)
    )

    return lines.select(
        "doc_id",
        "text_hash",
        "line_no",
        octet_length(line).alias("line_bytes"),
        xxhash64(token_count, leading_tokens, when(is_mostly_values, line)).alias(
            "leaf"
        ),
        min_doc_frequency.alias("min_holders"),
        token_count.alias("n_tokens"),
        transform(tokens, lambda token: F.hash(token)).alias("fields"),
    )


def _find_recurring_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each line with a recurring template once, flagging those in its first document."""
    doc_frequency = count_distinct("text_hash").alias("holders")
    is_recurring = col("holders") >= col("min_holders")
    is_large_leaf = (count("*") > _SMALL_LEAF_LINES) | (
        F.sum("n_tokens") > _SMALL_LEAF_TOKENS
    )
    leaves = lines.groupBy(*_LEAF_KEY).agg(
        doc_frequency, is_large_leaf.alias("is_crowded")
    )
    candidate_leaves = prepare_lookup(
        leaves.filter(is_recurring).select("leaf", "is_crowded")
    )
    lines = pinned(
        lines.join(candidate_leaves, "leaf").withColumn("shape", xxhash64("fields"))
    )

    templates = _assign_templates(
        _find_common_cells_in_small_leaves(lines.filter("NOT is_crowded")), config
    )
    if not (large_leaf_lines := lines.filter("is_crowded")).isEmpty():
        templates = templates.unionByName(
            _assign_templates(
                _find_common_cells_in_large_leaves(large_leaf_lines), config
            )
        )
    lines = lines.drop("fields", "n_tokens", "is_crowded")
    lines = pinned(lines.join(prepare_lookup(templates), ["leaf", "shape"]))
    first_text_hash = F.min(struct("doc_id", "text_hash"))["text_hash"].alias(
        "first_text"
    )
    distinct_texts = lines.groupBy(*_LEAF_KEY, "template", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    template_stats = distinct_texts.groupBy(*_LEAF_KEY, "template").agg(
        count("*").alias("holders"), first_text_hash
    )
    is_first = (col("text_hash") == col("first_text")).alias("is_first_holder")
    is_boilerplate = (col("holders") >= config.min_documents).alias("is_boilerplate")
    matches = lines.join(
        prepare_lookup(template_stats.filter(is_recurring)), ["leaf", "template"]
    )
    matches = matches.select(
        "doc_id", "text_hash", "line_no", "line_bytes", is_first, is_boilerplate
    )
    return matches.distinct()


def _find_common_cells_in_small_leaves(lines: DataFrame) -> DataFrame:
    """Find each distinct line's ``common`` cells with a single shuffle of whole lines.

    In a large corpus most lines share a leaf by chance, and shuffling a row per token would take
    many times the size of their text. Every grouping key includes the leaf, so no cell is shuffled.
    """
    exploded_cells = posexplode("fields").alias("position", "field")
    return (
        _aggregate_distinct_lines(lines.repartition("leaf"))
        .select(*_LEAF_KEY, "shape", "n_tokens", "holders", exploded_cells)
        .withColumn("support", F.sum("holders").over(Window.partitionBy(*_CELL_KEY)))
        .filter("support >= min_holders")
        .groupBy("shape", "leaf", "n_tokens")
        .agg(_collect_common_cells().alias("common"))
    )


def _find_common_cells_in_large_leaves(lines: DataFrame) -> DataFrame:
    """Find each distinct line's ``common`` cells without shuffling a whole leaf to one task.

    Lines in a large leaf are mostly similar, so only cells that differ from its most frequent line
    are exploded into rows. A cell of that modal line is supported by all lines that match it there.
    """
    distinct_lines = pinned(_aggregate_distinct_lines(lines))
    total_frequency = F.sum("holders")
    modal_line = F.max(struct("holders", "fields"))["fields"].alias("usual")
    leaves = distinct_lines.groupBy(*_LEAF_KEY).agg(
        modal_line, total_frequency.alias("total")
    )

    def contains_cell(fields_col: str, cell: Column) -> Column:
        return get(fields_col, cell["position"]) == cell["field"]

    cells = transform(
        "fields", lambda field, i: struct(i.alias("position"), field.alias("field"))
    )
    differing_cells = inline(
        F.filter(cells, lambda cell: ~contains_cell("usual", cell))
    )
    variants = distinct_lines.join(prepare_lookup(leaves), _LEAF_KEY).select(
        *_LEAF_KEY, "shape", "holders", differing_cells
    )
    support = variants.groupBy(*_CELL_KEY, "min_holders").agg(
        total_frequency.alias("support")
    )
    recurring_cells = prepare_lookup(
        support.filter("support >= min_holders").drop("min_holders")
    )
    common_variants = (
        variants.join(recurring_cells, _CELL_KEY)
        .groupBy("shape", "leaf")
        .agg(_collect_common_cells().alias("own"))
    )

    mismatch_counts = variants.groupBy("leaf", "position").agg(
        total_frequency.alias("dissent")
    )
    modal_cells = (
        leaves.select(
            *_LEAF_KEY, "total", posexplode("usual").alias("position", "field")
        )
        .join(mismatch_counts, ["leaf", "position"], "left")
        .withColumn("support", col("total") - coalesce("dissent", lit(0)))
        .groupBy("leaf")
        .agg(_collect_common_cells().alias("usual"))
    )
    shared_cells = F.filter("usual", lambda cell: contains_cell("fields", cell))
    distinct_lines = distinct_lines.join(
        common_variants, ["shape", "leaf"], "left"
    ).join(prepare_lookup(modal_cells), "leaf")
    return distinct_lines.withColumn(
        "common", concat(shared_cells, coalesce("own", array()))
    )


def _aggregate_distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each leaf, counting their distinct texts as ``holders``."""
    doc_frequency = count_distinct("text_hash").alias("holders")
    return lines.groupBy(*_LEAF_KEY, "shape", "n_tokens", "fields").agg(doc_frequency)


def _collect_common_cells() -> Column:
    """Collect cells that meet the minimum ``support``, as structs that sort most frequent first."""
    cell = struct((-col("support")).alias("rank"), "position", "field")
    return collect_list(when(col("support") >= col("min_holders"), cell))


def _assign_templates(
    distinct_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Assign a ``template`` hash to each distinct line that has enough ``common`` cells."""
    token_count = col("n_tokens")
    min_constants = greatest(
        ceil(token_count * config.similarity),
        least(token_count, lit(_MIN_CONSTANT_TOKENS)),
    )
    constants = F.slice(sort_array("common"), 1, min_constants.cast("int"))
    eligible_lines = distinct_lines.filter(size("common") >= min_constants)
    return eligible_lines.select("leaf", "shape", xxhash64(constants).alias("template"))
