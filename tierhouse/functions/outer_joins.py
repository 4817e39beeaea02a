"""Rewrite legacy outer join markers as explicit joins in flat masked code.

``FROM a, b WHERE a.x = b.x(+)`` becomes ``FROM a LEFT JOIN b ON a.x = b.x``. A clause is rewritten
only if its semantics are certain to be preserved; otherwise the markers remain for manual review.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    forall,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from tierhouse.functions.columns import first_match, let
from tierhouse.functions.masking import SPACE, fold_constant, unfold
from tierhouse.functions.sql_text import last_word
from tierhouse.functions.text import find_all, null_if_empty, replace_all, stripped

OUTER_JOIN_MARKER = fold_constant("(+)")
CLAUSE_END = (
    r"\b(?:GROUP|ORDER|HAVING|UNION|MINUS|EXCEPT|INTERSECT|CONNECT|START|FETCH)\b"
)

_MARKER_PATTERN = rf"\s*+{OUTER_JOIN_MARKER}"
_TABLE = r"[\w.${}]++\s++(?!WHERE\b)\w++"
# Captures the table list, any comments after it, and the WHERE condition.
_COMMA_JOIN = (
    rf"(?i)\bFROM\s++({_TABLE}(?:\s*+,\s*+{_TABLE})++)"
    rf"({SPACE})WHERE\b((?:(?!{CLAUSE_END})[^;])++)"
)
_EQUALITY = r'\A(\w++)\.[\w"]++\s*+=\s*+(\w++)\.[\w"]++\z'
_CONDITION = r"(?is)(?:\A|\bAND\b)((?:(?!\bAND\b).)++)"


def with_explicit_joins(code: Column) -> Column:
    """Rewrite comma joins that have outer join markers as explicit joins."""

    def rewrite(clause: Column) -> Column:
        tables, comments, where = (
            regexp_extract(clause, _COMMA_JOIN, n) for n in (1, 2, 3)
        )
        parts = struct(
            split(tables, r"\s*,\s*").alias("tables"),
            transform(find_all(where, _CONDITION, 1), stripped).alias("conditions"),
        )
        joins = let(
            parts, lambda parsed: _build_joins(parsed["tables"], parsed["conditions"])
        )
        is_conjunction = ~where.rlike(r"(?i)\b(?:OR|CASE)\b")
        rewritten = concat(regexp_replace(comments, r"\s", ""), joins)
        return coalesce(
            when(clause.contains(OUTER_JOIN_MARKER) & is_conjunction, rewritten), clause
        )

    return replace_all(code, _COMMA_JOIN, rewrite)


def _build_joins(tables: Column, conditions: Column) -> Column:
    """Inner join the required tables, then left join the optional ones in order; null if unsafe."""
    marked_aliases = transform(conditions, _optional_table_alias)
    optional = F.filter(
        tables, lambda table: array_contains(marked_aliases, last_word(table))
    )

    def build_if_safe(optional: Column) -> Column:
        required = array_except(tables, optional)
        join_order = transform(optional, last_word)
        all_movable = forall(
            conditions, lambda condition: _can_move_condition(condition, join_order)
        )
        clause = let(
            required,
            lambda required: _build_join_clause(required, optional, conditions),
        )
        return when((size(required) > 0) & all_movable, clause)

    return let(optional, build_if_safe)


def _build_join_clause(
    required: Column, optional: Column, conditions: Column
) -> Column:
    aliases = transform(required, last_word)

    def render_conditions(keyword: str, alias: Column) -> Column:
        matching = F.filter(
            conditions,
            lambda condition: _target_join_alias(condition, aliases) == alias,
        )
        predicate = regexp_replace(
            array_join(matching, "\n  AND "), _MARKER_PATTERN, ""
        )
        return concat(lit(keyword), null_if_empty(predicate))

    def render_table(table: Column, index: Column) -> Column:
        keywords = [(index == 0, "FROM "), (index < size(required), "JOIN ")]
        on_clause = render_conditions(" ON ", last_word(table))
        return concat_ws("", first_match(keywords, "LEFT JOIN "), table, on_clause)

    table_clauses = transform(concat(required, optional), render_table)
    return concat_ws("\n", table_clauses, render_conditions("WHERE ", lit("")), lit(""))


def _target_join_alias(condition: Column, required_aliases: Column) -> Column:
    """Return the alias whose ON clause gets a condition, or an empty string if it stays in WHERE."""
    aliases = (upper(regexp_extract(condition, _EQUALITY, group)) for group in (1, 2))
    left_pos, right_pos = (
        array_position(required_aliases, alias).cast("int") for alias in aliases
    )
    later_alias = element_at(required_aliases, greatest(left_pos, right_pos))
    is_inner_join = (least(left_pos, right_pos) > 0) & (left_pos != right_pos)
    return when(is_inner_join, later_alias).otherwise(_optional_table_alias(condition))


def _optional_table_alias(condition: Column) -> Column:
    """Return the alias marked with ``(+)`` in a condition, or an empty string if there is none."""
    return upper(regexp_extract(condition, rf'(\w++)\.[\w"]++{_MARKER_PATTERN}', 1))


def _can_move_condition(condition: Column, join_order: Column) -> Column:
    """Return whether a condition is unmarked, or is complete and uses no table joined later."""
    position = array_position(join_order, _optional_table_alias(condition))
    aliases = find_all(upper(unfold(condition)), r"(\w++)\.", 1)
    aliases_in_scope = forall(
        aliases, lambda alias: array_position(join_order, alias) <= position
    )
    is_complete = ~unfold(condition).rlike(
        r"(?i)\b(?:BETWEEN|SELECT)\b"
    ) & condition.rlike("[=<>]")
    return ~condition.contains(OUTER_JOIN_MARKER) | (
        (position > 0) & aliases_in_scope & is_complete
    )
