"""Rewrite SQL without modifying its comments, literals or quoted identifiers.

Each of these tokens is masked with a numbered placeholder of the same form (``/*0*/``, ``'1'``,
``"2_name"``). Plain regular expressions can then rewrite the rest, and the original tokens are
restored afterwards.

Nesting is masked in a similar way. The innermost parentheses are *folded*: their characters are
mapped to the Unicode Private Use Area, where patterns match them as one operand. This repeats until
no parentheses remain, so every rule operates on flat text regardless of nesting depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    get,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    translate,
    when,
)

from tierhouse.functions.columns import let
from tierhouse.functions.sql_text import BLOCK_COMMENT, WHOLE_LITERAL
from tierhouse.functions.text import any_of, find_all, replace_all

MASKED_COMMENT = r"/\*\d++\*/"
SPACE = rf"(?:\s++|{MASKED_COMMENT})*+"

# A line comment includes its newline, so that moving it cannot comment out other code.
_MASKABLE = any_of(r"--[^\n]*+\n", BLOCK_COMMENT, WHOLE_LITERAL, r'"[^"]*+"?')
_PLACEHOLDER = any_of(MASKED_COMMENT, r"'[a-z]*+\d++'", r'"\w++"')

_FOLD_OFFSET = 0xE000
_PLAIN_CHARS = "".join(map(chr, range(ord("\t"), 127)))
_FOLDED_CHARS = "".join(chr(_FOLD_OFFSET + ord(char)) for char in _PLAIN_CHARS)
# Code points that folding never produces. Rules use them to annotate folded text for outer levels.
MARKERS = "".join(chr(_FOLD_OFFSET + code_point) for code_point in range(ord("\t")))

# A folded pair of parentheses, including its contents.
FOLDED_GROUP = "[\ue000-\ue07f][^\\x00-\\x7f]*+"
# The entire input is wrapped in a synthetic outermost call with this name.
_ROOT_MARKER = ":whole:"
_PAREN_PAIR = r"\([^()]*+\)"
_INNERMOST_CALL = rf"(?:(?<![\w.:])[\w.:]++\s*+)?{_PAREN_PAIR}"
# Much faster to match, and sufficient when the name before the parentheses is irrelevant.
_INNERMOST_PAIR = any_of(
    _PAREN_PAIR, rf"{_ROOT_MARKER}(?<![\w.:]{_ROOT_MARKER}){_PAREN_PAIR}"
)
_ADJACENT_PARENS = "|".join(r"\)" * depth + r"\(" * depth for depth in (1, 2, 3, 4))


def fold_constant(text: str) -> str:
    """Return the folded form of a Python string."""
    return text.translate(str.maketrans(_PLAIN_CHARS, _FOLDED_CHARS))


def folded(code: Column) -> Column:
    """Fold code so that it matches ``FOLDED_GROUP`` and is hidden from plain-text patterns."""
    return translate(code, _PLAIN_CHARS, _FOLDED_CHARS)


def unfold(code: Column) -> Column:
    """Restore all folded code and remove the markers."""
    return translate(code, _FOLDED_CHARS + MARKERS, _PLAIN_CHARS)


def kept_call(head: Column, inside: Column) -> Column:
    """Fold a call's parentheses and arguments without rewriting them, leaving its name unfolded."""
    return concat(head, folded(concat(lit("("), inside, lit(")"))))


def rewrite_bottom_up(
    code: Column,
    rewrite_flat: Callable[[Column], Column] = lambda flat: flat,
    rewrite_call: Callable[[Column, Column], Column] = kept_call,
) -> Column:
    """Rewrite and fold masked code from the innermost parentheses outwards.

    ``rewrite_flat`` receives the contents of each pair, then the entire code. ``rewrite_call``
    receives the name before the pair and its rewritten contents. Both must fold any parentheses
    they emit. Code with unbalanced parentheses is returned unchanged.
    """
    innermost_pattern = (
        _INNERMOST_PAIR if rewrite_call is kept_call else _INNERMOST_CALL
    )

    def fold_group(group: Column) -> Column:
        inside = substring_index(substring_index(group, "(", -1), ")", 1)
        head = substring_index(group, "(", 1)

        def rewrite_unless_root(flat: Column) -> Column:
            return when(head == _ROOT_MARKER, flat).otherwise(rewrite_call(head, flat))

        return let(let(inside, rewrite_flat), rewrite_unless_root)

    def fold_level(acc: Column, _: Column) -> Column:
        return when(
            acc.contains("("), replace_all(acc, innermost_pattern, fold_group)
        ).otherwise(acc)

    def fold_all(sql: Column) -> Column:
        root_call = concat(lit(f"{_ROOT_MARKER}("), sql, lit(")"))
        rewritten = aggregate(
            sequence(lit(0), _nesting_depth_bound(sql)), root_call, fold_level
        )
        return let(
            rewritten, lambda flat: when(flat.rlike("[()]"), sql).otherwise(flat)
        )

    return let(code, fold_all)


def rewrite_if_matches(
    code: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply an expensive rewrite only to code that matches a cheap pre-filter pattern."""
    return let(code, lambda sql: when(sql.rlike(pattern), rewrite(sql)).otherwise(sql))


def extract_masked_tokens(sql: Column | str) -> Column:
    """List the tokens that ``mask_sql`` replaces, ordered by placeholder index."""
    return find_all(concat(sql, lit("\n")), _MASKABLE)


def mask_sql(sql: Column | str) -> Column:
    """Replace each comment, literal and quoted identifier with a numbered placeholder."""

    def build_placeholder(token: Column, index: Column) -> Column:
        quote = left(token, lit(1))
        number = index.cast("string")
        name = regexp_replace(token, r"\W", "")
        return (
            when(quote == "'", concat(quote, number, quote))
            .when(quote == '"', concat(quote, number, lit("_"), name, quote))
            .otherwise(concat(lit("/*"), number, lit("*/")))
        )

    return replace_all(concat(sql, lit("\n")), _MASKABLE, build_placeholder)


def unmask_sql(
    code: Column | str,
    tokens: Column | str,
    convert: Callable[[Column, Column], Column] = lambda placeholder, token: token,
) -> Column:
    """Restore masked tokens. Placeholders passed to ``convert`` keep rewrite tags: ``'date1'``."""

    def restore_token(placeholder: Column) -> Column:
        return convert(
            placeholder, get(tokens, regexp_extract(placeholder, r"\d+", 0).cast("int"))
        )

    return btrim(replace_all(code, _PLACEHOLDER, restore_token), lit(" \t\r\n"))


def _nesting_depth_bound(code: Column) -> Column:
    """Return an upper bound on nesting depth. Sibling pairs fold in one pass and count once."""
    parens = regexp_replace(code, r"[^()]++", "")
    return regexp_count(regexp_replace(parens, _ADJACENT_PARENS, ""), lit(r"\("))
