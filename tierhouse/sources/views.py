"""Temporary views that refresh when their underlying stored tables change.

A DataFrame is bound to the files it was created from, so each view tracks the tables its
definition reads and is recreated whenever this process commits to one of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Builds a model's DataFrame from the data available at call time.
ViewDefinition = Callable[[], DataFrame]

_views: dict[tuple[SparkSession, str], tuple[ViewDefinition, set[str]]] = {}
_paths_read: ContextVar[set[str]] = ContextVar("paths_read")


def define_view(
    spark: SparkSession, name: str, definition: ViewDefinition
) -> DataFrame:
    """Create or replace a temporary view and return its current snapshot."""
    dependencies: set[str] = set()
    token = _paths_read.set(dependencies)
    try:
        df = definition()
    finally:
        _paths_read.reset(token)
    df.createOrReplaceTempView(name)
    _views[spark, name] = definition, dependencies
    return df


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a temporary view if it exists."""
    _views.pop((spark, name), None)
    spark.catalog.dropTempView(name)


def record_view_dependency(path: str) -> None:
    """Record that the view being defined, if any, reads the table at ``path``."""
    _paths_read.get(set()).add(path)


def refresh_dependent_views(path: str) -> None:
    """Recreate views that depend on a table, dropping any that no longer resolve against it."""
    for (spark, name), (definition, dependencies) in list(_views.items()):
        if path in dependencies:
            try:
                define_view(spark, name, definition)
            except AnalysisException as error:
                log.warning("dropping the view %s: %s", name, error.getCondition())
                drop_view(spark, name)
