"""Strict string casts that accept one format per type and return null instead of raising.

Spark's built-in casts are lenient: they parse ``2024`` as a date and ``1e3`` as a decimal. Format
drift in an extract should surface as a failed cast instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

ISO_TIMESTAMP = rf"{_DATE}[T ]{_TIME}(\.[0-9]+)?"

_TYPE_PATTERNS = {
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": rf"{_INTEGER}(\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}


def strict_cast(column: Column, data_type: str, pattern: str | None = None) -> Column:
    """Cast a string column to ``data_type``, returning null on format mismatch or overflow.

    Decimals are rounded half away from zero. ``pattern`` is a regular expression that overrides
    the type's default pattern. Types without a pattern follow Spark's casting rules.
    """
    pattern = pattern or _TYPE_PATTERNS.get(data_type.partition("(")[0])
    cast_value = column.try_cast(data_type)
    return (
        when(column.rlike(rf"\A(?:{pattern})\z"), cast_value) if pattern else cast_value
    )
