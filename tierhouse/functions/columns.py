"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    create_map,
    explode,
    lit,
    transform,
    try_element_at,
    when,
)


def string_array(values: Iterable[str] = ()) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return array(*map(lit, values)).cast("array<string>")


def map_lookup(key: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look up ``key`` in a map literal, returning null if the key is missing."""
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(map_col.cast("map<string,string>"), key)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression returning the first matching rule's value, or ``default``."""
    case_expr = when(lit(False), default)
    for condition, value in rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an alphabetically sorted array of the names whose condition is true."""
    names = [when(conditions[name], name).otherwise("") for name in sorted(conditions)]
    return array_remove(array(*names).cast("array<string>"), "")


def evaluate_once(expr: Column | str) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that references it, but does not
    push a filter below a generator whose output the filter depends on.
    """
    return explode(array(expr))


def let(expr: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``body`` within a single expression."""
    return transform(array(expr), lambda x: body(x))[0]
