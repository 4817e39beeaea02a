"""The migration's configuration: variables, SQL functions and excluded files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tierhouse.functions.columns import string_array
from tierhouse.operators.joins import repartition_by_key

SCHEMA_KINDS = ("external", "internal")


@dataclass(frozen=True)
class SchemaVariable:
    """A registered ``${NAME}`` variable that identifies a database schema.

    An ``external`` variable refers to a source system, and its value is the bronze table prefix.
    An ``internal`` one refers to a silver or gold schema, also identified by its table prefixes.
    """

    name: str
    kind: str | None
    mapped_value: str | None
    layer: str | None
    table_prefixes: tuple[str, ...]


class Registry:
    """Typed access to a table of registry entries."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries

    def entries(self, entry_type: str) -> DataFrame:
        """Return the entries of one type: ``variable``, ``function`` or ``exclusion``."""
        return self._entries.filter(col("entry_type") == entry_type)

    def with_entries(
        self, df: DataFrame, key: Sequence[str], **refs: Column
    ) -> DataFrame:
        """Join each row to the registry entries it references. ``df`` is scanned twice.

        ``variable=names`` adds a ``variables`` column mapping each name to its entry, or to null
        if it is unregistered. ``function=names`` adds ``functions`` in the same way.
        """
        names = (
            array_distinct(coalesce(column, string_array())) for column in refs.values()
        )
        names_by_type = map_from_arrays(string_array(refs), array(*names))
        refs_df = df.select(*key, explode(names_by_type).alias("entry_type", "names"))
        refs_df = refs_df.withColumn("entry_name", explode_outer("names"))
        entry = struct("kind", "mapped_value", "needs_deployment").alias("entry")
        entries_df = self._entries.select("entry_type", "entry_name", entry)

        def collect_map(entry_type: str) -> Column:
            is_match = (col("entry_type") == entry_type) & col("entry_name").isNotNull()
            pairs = collect_set(when(is_match, struct("entry_name", "entry")))
            return map_from_entries(pairs).alias(f"{entry_type}s")

        joined_df = refs_df.join(entries_df, ["entry_type", "entry_name"], "left")
        maps_df = (
            repartition_by_key(joined_df, *key)
            .groupBy(*key)
            .agg(*map(collect_map, refs))
        )
        return repartition_by_key(df, *key).join(maps_df, list(key), "left")

    @cached_property
    def schemas(self) -> list[SchemaVariable]:
        """The variables that identify a source system or layer, sorted by name.

        There is only one per system and they determine how table references are matched, so they
        are collected and inlined as literals in query plans. All other entries scale with the size
        of the migration and are only accessed through joins.
        """
        columns = ("entry_name", "kind", "mapped_value", "layer", "table_prefixes")
        is_schema = col("kind").isin(*SCHEMA_KINDS) | (size("table_prefixes") > 0)
        rows = self.entries("variable").filter(is_schema).select(*columns).collect()
        schemas = [
            SchemaVariable(*values, tuple(p for p in prefixes or () if p is not None))
            for *values, prefixes in rows
        ]
        return sorted(schemas, key=lambda variable: variable.name)

    def of_kind(self, *kinds: str) -> list[SchemaVariable]:
        """Return the ``external`` or ``internal`` variables, sorted by name."""
        return [variable for variable in self.schemas if variable.kind in kinds]

    @property
    def source_prefixes(self) -> dict[str, str]:
        """The bronze table prefix for each source system, including the trailing underscore."""
        external = self.of_kind("external")
        return {
            v.name: f"{v.mapped_value}_" for v in external if v.mapped_value is not None
        }

    @property
    def table_prefixes(self) -> list[str]:
        """The prefixes that mark an unqualified SQL identifier as a table name."""
        return sorted({prefix for v in self.schemas for prefix in v.table_prefixes})

    def bronze_name(self, variable: str, table: str) -> str:
        """Return a source table's bronze name, using the prefix registered for its system."""
        return self.source_prefixes.get(variable, "") + table.upper()


def get_entry(map_column: str, name: Column) -> Column:
    """Look up ``name`` in a map added by ``Registry.with_entries``, returning null if missing."""
    return try_element_at(col(map_column), name)


def filter_entry_names(
    map_column: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the sorted names in ``map_column`` whose entries satisfy ``predicate``."""
    return sort_array(
        map_keys(map_filter(map_column, lambda _, entry: predicate(entry)))
    )
