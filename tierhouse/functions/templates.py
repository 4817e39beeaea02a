"""Extract dependencies from a model's templated SQL and fix keyword typos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    lit,
    regexp_replace,
    size,
    upper,
)

from tierhouse.functions.columns import map_lookup
from tierhouse.functions.sql_text import COMMENTS, LITERAL
from tierhouse.functions.text import find_all, replace_all

# An unclosed opening tag is not a comment; the group captures the text after it.
TEMPLATE_COMMENT = r"(?s)\{#(?:.*?#\}|(.*))"
REF = r"""\{\{\s*ref\s*\(\s*(['"])(\w+)\1\s*\)\s*\}\}"""
SOURCE = r"""\{\{\s*source\s*\(\s*(?:'\w+'|"\w+")\s*,\s*(['"])(\w+)\1\s*\)\s*\}\}"""

# Misspelled keywords that are safe to correct automatically.
KEYWORD_TYPOS = {"FORM": "FROM", "SLECT": "SELECT"}

_NOT_SQL = "|".join(
    [
        LITERAL,
        r'"[^"]*+"?',
        *COMMENTS,
        r"\{#.*?(?:#\}|\z)",
        r"\{\{.*?(?:\}\}|\z)",
        r"\{%.*?(?:%\}|\z)",
    ]
)
_TYPO_OR_NOT_SQL = rf"(?is){_NOT_SQL}|(?<![\w.])({'|'.join(KEYWORD_TYPOS)})(?!\w)"


def strip_template_comments(body: Column | str) -> Column:
    """Replace each template comment with a space, treating a null body as empty."""
    return regexp_replace(coalesce(body, lit("")), TEMPLATE_COMMENT, " $1")


def extract_refs(body: Column | str) -> Column:
    """List the distinct models referenced by ``{{ ref('model') }}``."""
    return array_distinct(find_all(strip_template_comments(body), REF, 2))


def extract_sources(body: Column | str) -> Column:
    """List the distinct tables referenced by ``{{ source('layer', 'TABLE') }}``."""
    return array_distinct(find_all(strip_template_comments(body), SOURCE, 2))


def extract_inputs(body: Column | str) -> Column:
    """List the distinct models and sources that a model body depends on."""
    return array_union(extract_refs(body), extract_sources(body))


def typo_count(body: Column | str) -> Column:
    """Count misspelled keywords outside quotes, comments and template tags."""
    matches = find_all(coalesce(body, lit("")), _TYPO_OR_NOT_SQL, 1)
    return size(array_remove(matches, ""))


def fix_keyword_typos(body: Column | str) -> Column:
    """Correct the keywords counted by ``typo_count``, leaving all other text unchanged."""
    return replace_all(
        body,
        _TYPO_OR_NOT_SQL,
        lambda match: coalesce(map_lookup(upper(match), KEYWORD_TYPOS), match),
    )
