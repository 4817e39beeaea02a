"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, dayofmonth, lit, month, trunc, when, year


def moment(value: date | datetime) -> Column:
    """Build a ``date`` literal from a date or a ``timestamp_ntz`` literal from a datetime."""
    data_type = "timestamp_ntz" if isinstance(value, datetime) else "date"
    return lit(value.isoformat()).cast(data_type)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    key = (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )
    return key.try_cast("int")


def safe_add_months(date_col: Column | str, months: Column) -> Column:
    """Add months, clamping to month end; return null if the result is outside years 1 to 9999."""
    month_index = year(date_col).cast("bigint") * 12 + month(date_col) - 1 + months
    return when(month_index.between(12, 9999 * 12 + 11), add_months(date_col, months))
