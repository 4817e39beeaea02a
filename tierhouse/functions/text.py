"""Helpers for trimming, searching and replacing text in string columns."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    split,
    transform,
    trim,
    when,
    zip_with,
)

from tierhouse.functions.columns import let, map_lookup

# A control character that marks where to split a string.
_DELIMITER = "\x1f"


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces, but no other whitespace, and return null if the result is empty."""
    return null_if_empty(trim(text))


def stripped(text: Column | str) -> Column:
    """Trim spaces, tabs and line breaks, and return null if the result is empty."""
    return null_if_empty(btrim(text, lit(" \t\r\n")))


def any_of(*patterns: str) -> str:
    """Build an alternation of regexes that each start with a literal, possibly escaped, character.

    A plain alternation tries every branch at every position. This one tests one character class
    first, and is several times faster when matches are rare.
    """
    prefixes = [
        pattern[:2] if pattern[0] == "\\" else pattern[0] for pattern in patterns
    ]
    branches = (
        f"(?<={prefix}){pattern.removeprefix(prefix)}"
        for prefix, pattern in zip(prefixes, patterns)
    )
    return f"[{''.join(re.escape(prefix[-1]) for prefix in prefixes)}](?:{'|'.join(branches)})"


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the given capture group of every regex match, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def replace_by_position(
    text: Column | str, pattern: str, replacements: Column
) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = split(text, pattern, -1)
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def replace_all(
    text: Column | str, pattern: str, replacer: Callable[..., Column]
) -> Column:
    """Replace each match with ``replacer(match)``, or ``replacer(match, index)`` if it takes both.

    Replacements are inserted literally and are not rescanned. Matches must not be empty.
    """
    takes_index = len(inspect.signature(replacer).parameters) == 2

    def replace_part(part: Column, index: Column) -> Column:
        replacement = (
            replacer(part, shiftright(index, 1)) if takes_index else replacer(part)
        )
        return when(index.bitwiseAND(1) == 0, part).otherwise(replacement)

    parts = let(text, lambda value: _split_at_matches(value, pattern))
    return array_join(transform(parts, replace_part), "")


def replace_known(
    text: Column | str, pattern: str, replacements: Mapping[str, str]
) -> Column:
    """Replace matches that are keys of ``replacements``, leaving other matches unchanged."""
    return replace_all(
        text, pattern, lambda match: coalesce(map_lookup(match, replacements), match)
    )


def _split_at_matches(text: Column, pattern: str) -> Column:
    """Split text into alternating non-matching and matching parts.

    ``split`` compiles its pattern for every value, so matches are delimited in one regex pass and
    the text is split on the delimiter. Only text that already contains it is searched twice.
    """
    delimited = regexp_replace(text, pattern, f"{_DELIMITER}$0{_DELIMITER}")
    pairs = zip_with(
        split(text, pattern), find_all(text, pattern), lambda a, b: array(a, b)
    )
    interleaved = F.filter(flatten(pairs), isnotnull)
    return when(text.contains(_DELIMITER), interleaved).otherwise(
        split(delimited, _DELIMITER)
    )
