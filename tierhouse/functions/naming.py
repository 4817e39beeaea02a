"""Naming conventions that map file and model name prefixes to model roles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    overlay,
    regexp_replace,
    substring_index,
    when,
)

from tierhouse.errors import ConfigurationError
from tierhouse.functions.columns import first_match


@dataclass(frozen=True)
class Role:
    """A model type with its name prefixes, layer, folder and default materialization."""

    name: str
    file_prefix: str
    model_prefix: str
    layer: str
    folder: str
    materialization: str


# The four roles, ordered from upstream to downstream.
STAGING = Role("staging", "adq_", "stg_", "silver", "silver/silver_adq", "view")
MASTER = Role("master", "mas_", "mas_", "silver", "silver/silver_mas", "table")
DIMENSION = Role("dimension", "d_", "d_", "gold", "gold", "table")
FACT = Role("fact", "f_", "f_", "gold", "gold", "incremental")
ROLES = (STAGING, MASTER, DIMENSION, FACT)

# A staging model whose source exceeds this row count is materialized as a table.
VIEW_ROW_LIMIT = 10_000_000


def get_model_role(model_name: str) -> Role:
    """Return the role that matches a model name's prefix."""
    for role in ROLES:
        if model_name.startswith(role.model_prefix):
            return role
    prefixes = ", ".join(role.model_prefix for role in ROLES)
    raise ConfigurationError(f"model {model_name} must start with one of {prefixes}")


def map_model_role(
    name: Column, getter: Callable[[Role], object], default: object = None
) -> Column:
    """Map each model name to ``getter(role)``, or to ``default`` if no role matches."""
    return first_match(
        ((name.startswith(r.model_prefix), getter(r)) for r in ROLES), default
    )


def choose_materialization(name: Column, source_row_count: Column) -> Column:
    """Return the role's default materialization, or ``table`` for staging over a large source."""
    is_large_staging = name.startswith(STAGING.model_prefix) & (
        source_row_count > VIEW_ROW_LIMIT
    )
    role_default = map_model_role(name, lambda role: role.materialization)
    return when(is_large_staging, "table").otherwise(role_default)


def file_stem(file_path: Column) -> Column:
    """Return the lowercase file name without its directory or final extension."""
    return regexp_replace(lower(substring_index(file_path, "/", -1)), r"\.[^.]*\z", "")


def file_role(stem: Column) -> Column:
    """Return the role name for a legacy file stem, or ``other`` if no prefix matches."""
    return first_match(
        ((stem.startswith(r.file_prefix), r.name) for r in ROLES), "other"
    )


def model_name(stem: Column) -> Column:
    """Return the model name for a legacy file stem, or null if it has no role."""

    def replace_prefix(role: Role) -> Column:
        return overlay(stem, lit(role.model_prefix), 1, len(role.file_prefix))

    return first_match(
        (stem.startswith(role.file_prefix), replace_prefix(role)) for role in ROLES
    )


def model_path(name: Column) -> Column:
    """Return the path of a model's SQL file in the repository."""
    return map_model_role(
        name, lambda role: concat(lit(f"{role.folder}/"), name, lit(".sql"))
    )
