"""Extract variables, tables, function calls and columns from legacy SQL.

These helpers use regexes rather than a parser, so they also work on malformed or truncated SQL.
Comments and literals are stripped first; the result is called a statement's *code*. A *word* is a
sequence of ASCII letters, digits and underscores, matching ``\\w`` on the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    exists,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from tierhouse.functions.columns import let
from tierhouse.functions.text import any_of, find_all, null_if_empty

VARIABLE = r"\$\{([\w.]++)\}"
BLOCK_COMMENT = r"/\*(?s:.*?)(?:\*/|\z)"
COMMENTS = (r"--[^\n]*+", BLOCK_COMMENT)
LITERAL = r"'[^']*+'?"
# An escaped (doubled) quote looks like two adjacent literals; this matches them as one.
WHOLE_LITERAL = f"{LITERAL}(?:{LITERAL})*+"
COLUMN = r"\w++(?:\.\w++)?"
CALL_LOOKAHEAD = r"(?=\s*+\((?!\+\)))"

# Keywords that can precede a parenthesis but are not functions.
NON_FUNCTION_KEYWORDS = (
    "AND AS EXISTS FROM IN INSERT JOIN NOT ON OR OVER SELECT USING VALUES WHERE".split()
)

_WRITE_KEYWORDS = r"INTO|UPDATE|TABLE|DELETE\s++FROM"
BEFORE_TABLE = rf"(?<!\w)(?:{_WRITE_KEYWORDS}|FROM|JOIN)"


def strip_comments_and_literals(sql: Column | str) -> Column:
    """Replace each comment and literal with a space. An unterminated one extends to the end."""
    return regexp_replace(sql, any_of(*COMMENTS, LITERAL), " ")


def extract_variables(text: Column | str) -> Column:
    """List the name in every ``${NAME}``, including duplicates."""
    return find_all(text, VARIABLE, 1)


def extract_words(code: Column | str) -> Column:
    """List all words in uppercase."""
    return find_all(upper(regexp_replace(code, r"[^\x00-\x7F]", " ")), r"\w++")


def join_count(code: Column | str) -> Column:
    """Count occurrences of the JOIN keyword."""
    return regexp_count(code, lit(r"(?i)JOIN(?<!\wJOIN)(?!\w)"))


def extract_cte_names(code: Column | str) -> Column:
    """List the CTE names defined by ``name AS (``, in uppercase."""
    return transform(find_all(code, r"(?i)(?<!\w)(\w++)\s++AS\s*+\(", 1), upper)


def table_prefix_lookahead(table_prefixes: Sequence[str]) -> str:
    """Build a lookahead for any of the prefixes, for use in a case-insensitive pattern."""
    return (
        f"(?={'|'.join(map(re.escape, table_prefixes))})" if table_prefixes else "(?!)"
    )


def last_word(text: Column) -> Column:
    """Return the trailing word of a string in uppercase."""
    return upper(regexp_extract(text, r"(?<!\w)\w++\z", 0))


def extract_tables(code: Column | str, table_prefixes: Sequence[str]) -> Column:
    """List table references as structs of ``access``, ``variable`` and ``name``.

    A table is ``${V}.word`` anywhere, or an unqualified word with a known prefix after FROM, JOIN,
    INTO, UPDATE or TABLE that is not a CTE name.
    """
    qualified = rf"(?:{BEFORE_TABLE}\s*+)?{VARIABLE}\.\w++"
    unqualified = (
        rf"{BEFORE_TABLE}\s++{table_prefix_lookahead(table_prefixes)}\w++(?!\.)"
    )

    def parse_table(match: Column) -> Column:
        is_write = match.rlike(rf"(?i)\A(?:{_WRITE_KEYWORDS})")
        return struct(
            when(is_write, "write").otherwise("read").alias("access"),
            null_if_empty(regexp_extract(match, VARIABLE, 1)).alias("variable"),
            last_word(match).alias("name"),
        )

    def exclude_ctes(tables: Column) -> Column:
        def filter_tables(cte_names: Column) -> Column:
            return F.filter(
                tables,
                lambda t: ~_is_unqualified(t) | ~array_contains(cte_names, t["name"]),
            )

        return let(
            when(exists(tables, _is_unqualified), extract_cte_names(code)),
            filter_tables,
        )

    # The lookahead rules out most positions before the slower alternatives are tried.
    matches = find_all(code, f"(?i)(?=[$DFIJTU])(?:{qualified}|{unqualified})")
    return let(transform(matches, parse_table), exclude_ctes)


def extract_function_calls(code: Column | str, table_prefixes: Sequence[str]) -> Column:
    """List the uppercase, unqualified names of called functions, including duplicates.

    Excludes tables followed by a column list and columns followed by the outer join
    marker ``(+)``.
    """
    table_context = (
        rf"{VARIABLE}\.|{BEFORE_TABLE}\s++{table_prefix_lookahead(table_prefixes)}"
    )

    def extract_function_name(match: Column) -> Column:
        def keep_if_function(word: Column) -> Column:
            is_bare_word = length(match) == length(word)
            is_cte = ~match.startswith("$") & array_contains(
                extract_cte_names(code), word
            )
            return when(
                (is_bare_word | is_cte) & ~word.isin(NON_FUNCTION_KEYWORDS), word
            )

        return let(last_word(match), keep_if_function)

    matches = find_all(code, rf"(?i)(?:{table_context}|(?<!\w))\w++{CALL_LOOKAHEAD}")
    return F.filter(
        transform(matches, extract_function_name), lambda name: name.isNotNull()
    )


def extract_table_aliases(code: Column | str) -> Column:
    """List each ``${V}.table alias`` as a struct of ``variable``, ``name`` and ``alias``."""
    pattern = rf"{VARIABLE}\.(\w++)\s++(\w++)"
    return transform(
        find_all(code, pattern),
        lambda match: struct(
            regexp_extract(match, pattern, 1).alias("variable"),
            upper(regexp_extract(match, pattern, 2)).alias("name"),
            upper(regexp_extract(match, pattern, 3)).alias("alias"),
        ),
    )


def extract_qualified_columns(code: Column | str) -> Column:
    """List each distinct ``alias.column`` as a struct. Only quoted columns keep their case."""

    def parse_column(match: Column) -> Column:
        column = substring_index(match, ".", -1)
        name = when(column.startswith('"'), btrim(column, lit('"')))
        return struct(
            upper(substring_index(match, ".", 1)).alias("alias"),
            name.otherwise(upper(column)).alias("column"),
        )

    matches = find_all(code, r'(?<!\w)(?=(\w++\.(?:\w++|"\w++")))\w++', 1)
    return transform(array_distinct(matches), parse_column)


def _is_unqualified(table: Column) -> Column:
    return table["variable"].isNull()
