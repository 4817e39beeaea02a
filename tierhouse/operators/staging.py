"""Staging: select, rename, trim and cast source columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tierhouse.errors import ConfigurationError, MissingColumnError
from tierhouse.functions.casts import strict_cast
from tierhouse.functions.columns import matching_condition_names
from tierhouse.functions.text import trim_to_null


@dataclass(frozen=True)
class StagingColumn:
    """A case-sensitive source column name with an optional target name and data type."""

    source: str
    name: str | None = None
    data_type: str | None = None


def stage(
    df: DataFrame, columns: Sequence[StagingColumn], failures_col: str | None = None
) -> DataFrame:
    """Select ``columns``, trimming strings and converting empty strings to null.

    Values that fail to cast also become null. If ``failures_col`` is set, add a column with that
    name listing the source columns whose cast failed.
    """
    names = [column.name or column.source for column in columns]
    if len({name.lower() for name in names}) < len(names):
        raise ConfigurationError(f"staged names must differ by more than case: {names}")
    missing = [column.source for column in columns if column.source not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{missing} not among the source's columns {df.columns}"
        )

    # Spark resolves column names case-insensitively, so select columns by position.
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    select_exprs, cast_failures = [], {}
    for column, name in zip(columns, names):
        position = df.columns.index(column.source)
        is_string = isinstance(df.schema[position].dataType, StringType)
        value = uncast = (
            trim_to_null(f"_{position}") if is_string else col(f"_{position}")
        )
        if column.data_type:
            data_type = column.data_type
            value = (
                strict_cast(uncast, data_type)
                if is_string
                else uncast.try_cast(data_type)
            )
            cast_failures[column.source] = uncast.isNotNull() & value.isNull()
        select_exprs.append(value.alias(name))
    if failures_col:
        select_exprs.append(matching_condition_names(cast_failures).alias(failures_col))
    return positional_df.select(*select_exprs)
