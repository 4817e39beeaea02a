"""Rewrite code lookup calls as joins in flat masked code.

``SELECT ENUM_LABEL(t.x, 4) FROM t`` becomes a left join to the shared lookup view, which has one
row per code, so the join cannot fan out. Where a join would change the query's semantics (alongside
``*``, with GROUP BY, outside a select list), the call is kept and resolves to the deployed function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    when,
)

from tierhouse.functions.columns import let
from tierhouse.functions.masking import MARKERS, folded, fold_constant
from tierhouse.functions.outer_joins import CLAUSE_END
from tierhouse.functions.text import find_all, replace_all

LOOKUP_FUNCTION = "ENUM_LABEL"
LOOKUP_VIEW = "enum_labels"

# Markers that replace a call's parentheses and comma until its enclosing query is rewritten.
CALL_NOTE, _COMMA, _END = MARKERS[1:4]

_ARGUMENT = f"([^{CALL_NOTE}{_COMMA}{_END}]*+)"
_NAME = f"(?:{LOOKUP_FUNCTION}|{fold_constant(LOOKUP_FUNCTION)})"
_CALL = f"{_NAME}{CALL_NOTE}{_ARGUMENT}{_COMMA}{_ARGUMENT}{_END}"
# Captures the select list, the FROM clause and the remainder of one query.
_QUERY = (
    rf"(?is)(\bSELECT\b(?:(?!\b(?:FROM|SELECT)\b).)++)(FROM(?:(?!\bWHERE\b|{CLAUSE_END})[^;])++)"
    r"((?:(?!\bSELECT\b).)*+)"
)
_JOIN_BLOCKERS = r"(?i)(?<![./])\*\s*+(?:,|/\*|FROM\b)|\bGROUP\s++BY\b"
_LABEL_TEMPLATE = "(TRY_ELEMENT_AT(lookup%1$d.lookup_texts, BIGINT(%2$s)), lookup%1$d.lookup_description)"
_JOIN_TEMPLATE = (
    f"\nLEFT JOIN {LOOKUP_VIEW} lookup%1$d ON lookup%1$d.lookup_code = %2$s"
)


def mark_lookup_call(join_key: Column, language: Column) -> Column:
    """Fold and mark a lookup call so that ``with_lookup_joins`` can find it."""
    parts = (
        LOOKUP_FUNCTION + CALL_NOTE,
        folded(join_key),
        _COMMA,
        folded(language),
        _END,
    )
    return concat(*map(lit, parts))


def with_lookup_joins(flat: Column) -> Column:
    """Join the lookup view once per distinct join key in a select list, and unmark other calls."""

    def rewrite_query(query: Column) -> Column:
        select_list, from_clause, rest = (
            regexp_extract(query, _QUERY, group) for group in (1, 2, 3)
        )

        def add_joins(join_keys: Column) -> Column:
            def rewrite_call(call: Column) -> Column:
                join_key, language = (
                    regexp_extract(call, _CALL, group) for group in (1, 2)
                )
                args_sql = format_string(
                    _LABEL_TEMPLATE, array_position(join_keys, join_key), language
                )
                return concat(lit("COALESCE"), folded(args_sql))

            joins = transform(
                join_keys, lambda key, i: format_string(_JOIN_TEMPLATE, i + 1, key)
            )
            trimmed_from = regexp_replace(from_clause, r"\s+\z", "")
            rewritten_select = replace_all(select_list, _CALL, rewrite_call)
            return concat_ws("", rewritten_select, trimmed_from, joins, lit("\n"), rest)

        join_keys = array_distinct(find_all(select_list, _CALL, 1))
        return when(query.rlike(_JOIN_BLOCKERS), query).otherwise(
            let(join_keys, add_joins)
        )

    rewritten = unmark_lookup_calls(replace_all(flat, _QUERY, rewrite_query))
    return when(flat.rlike(r"(?i)\bSELECT\b"), rewritten).otherwise(flat)


def unmark_lookup_calls(code: Column) -> Column:
    """Restore marked calls that were not replaced by a join to ordinary folded calls."""
    for marker, char in zip((CALL_NOTE, _COMMA, _END), fold_constant("(,)")):
        code = replace(code, lit(marker), lit(char))
    return code
